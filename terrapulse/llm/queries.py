"""One function per job over the text, page and vector tables: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.llm.hard_negatives import mine_hard_negatives
from terrapulse.llm.kd_search import exact_top_k
from terrapulse.llm.language_id import fit_languages, identify_language
from terrapulse.llm.line_dedup import kept_lines, repeated_line_bitmaps
from terrapulse.llm.nn_graph import nearest_by_graph
from terrapulse.llm.packing import pack_documents
from terrapulse.llm.piece_encoding import encode_pieces
from terrapulse.llm.simhash import simhash_groups
from terrapulse.llm.spelling import drop_letter, spelling_groups, word_counts
from terrapulse.llm.substring_dedup import remove_repeated_passages
from terrapulse.llm.token_counts import token_counts
from terrapulse.llm.toxicity import fit_toxicity, score_toxicity
from terrapulse.llm.url_filter import ALLOW, BLOCK, filter_urls

URL_RULES = ((BLOCK, "net/"), (ALLOW, "example.net/en/"), (BLOCK, "example.com/de/"), (ALLOW, "org/fr/"))
#: The token that ends a document in a packed sequence.
END_OF_DOCUMENT = 1


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file from folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def fold(n: int) -> Column:
    """Which of n parts a document belongs to, by its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(n))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address."""
    return filter_urls(table(spark, tables_dir, "pages"), URL_RULES)


def _in_256ths(vec: Column) -> Column:
    """A vector's components as whole 256ths; null if one is null or not finite."""
    fine = F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(fine, F.transform(vec.cast("array<double>"), lambda x: F.floor(x * 256).cast("double")))


def exact_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best whole-number inner products of every fiftieth vector, its components taken in 256ths."""
    rows = table(spark, tables_dir, "embeddings").select("vec_id", _in_256ths(F.col("embedding")).alias("embedding"))
    found = exact_top_k(rows, rows.where("vec_id % 50 = 0"), 5)
    return found.withColumn("score", F.col("score").cast("long"))


def near_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the twenty nearest vectors of every twentieth one."""
    rows = table(spark, tables_dir, "embeddings")
    return nearest_by_graph(rows, rows.where("vec_id % 20 = 0"), 20)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document by a model that a fifth of them is held out from."""
    docs = table(spark, tables_dir, "documents")
    found = identify_language(docs, fit_languages(docs, fold(5) != 0))
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score", "bits_per_byte")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document, how many an earlier passage of 20 words or more repeats, and a digest of the rest."""
    found = remove_repeated_passages(table(spark, tables_dir, "documents"), window_words=20)
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of each document's SentencePiece ids, and a digest of what they decode to."""
    found = encode_pieces(table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return found.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 4096 tokens."""
    docs = table(spark, tables_dir, "documents")
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json").decode(), END_OF_DOCUMENT, 4096, keep_ids=False).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def simhash_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id among its near copies."""
    found = simhash_groups(table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a classifier that a third of them is held out from."""
    docs = table(spark, tables_dir, "documents")
    model = fit_toxicity(docs, table(spark, tables_dir, "labels"), fold(3) != 1)
    return score_toxicity(docs, model).select("doc_id", (fold(3) == 1).alias("held_out"), "score", "predicted")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 512 tokens."""
    return token_counts(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json").decode(), limit=512)


def line_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each document, how many go as other documents repeat them, and a digest of the rest."""
    docs = table(spark, tables_dir, "documents")
    found = kept_lines(docs, repeated_line_bitmaps(docs, min_docs=3, min_chars=20))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def word_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of all documents with their most frequent near spelling.

    One word in 97 of a document's loses a letter before it is counted, so that
    there are misspellings to find.
    """
    return spelling_groups(word_counts(table(spark, tables_dir, "documents"), drop_letter))


def label_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector and its five nearest of the same label.

    One label in seven is moved to the next, so that near vectors of another label exist.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = table(spark, tables_dir, "embeddings").select(F.col("vec_id").cast("long").alias("id"), label.cast("long").alias("label"), _in_256ths(F.col("embedding")).alias("vec"))
    rows = rows.dropna()
    found = mine_hard_negatives(rows, rows.where("id % 100 = 0"))
    return found.select("anchor_id", "positive_id", "rank", "negative_id", *(F.col(c).cast("long").alias(c) for c in ("positive_score", "negative_score")))
