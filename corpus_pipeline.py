"""From a table of documents to packed training sequences, stage by stage.

Each stage works on what the one before it kept and wrote:

1. toxicity: texts that a classifier finds toxic go.
2. language: texts without a letter, or that no known language codes well, go.
3. near copies: of documents with close SimHash fingerprints the first stays.
4. repeated passages: passages of 20 words or more that an earlier document
   holds are cut out; a document of which nothing is left goes.
5. packing: tokens are packed into sequences of 4096.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.llm.language_id import UNDETERMINED, fit_languages, identify_language
from terrapulse.llm.packing import pack_documents
from terrapulse.llm.queries import END_OF_DOCUMENT, table, tokenizer_file
from terrapulse.llm.simhash import simhash_groups
from terrapulse.llm.store import stored
from terrapulse.llm.substring_dedup import remove_repeated_passages
from terrapulse.llm.toxicity import fit_toxicity, score_toxicity

#: Bits per byte above which a text is in no known language; prose takes 2 to 3, evenly mixed bytes 8.
MOST_BITS = 6.0


#: Holds a document's columns while an operator adds its own, whatever their names.
ASIDE = "_document"


def _aside(docs: DataFrame, *left_out: str) -> DataFrame:
    """doc_id, text, and all columns but those left out as one."""
    return docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c not in left_out)).alias(ASIDE))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier doesn't find toxic.

    Null and empty texts stay, as nothing speaks against them. Repeated rows are
    judged alike. Columns may have any names.
    """
    model = fit_toxicity(docs, table(spark, tables_dir, "labels"))
    return score_toxicity(_aside(docs), model, keep=(ASIDE,)).where("predicted = 0").select(f"{ASIDE}.*")


def drop_unknown_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the languages that the table names.

    Null and empty texts and those without a letter go. Without any row that names
    its language all go. Repeated rows are judged alike. Columns may have any names.
    """
    found = identify_language(_aside(docs), fit_languages(docs), keep=(ASIDE,))
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("bits_per_byte") <= MOST_BITS)).select(f"{ASIDE}.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near copies, the one with the smallest id; rows without an id come last."""
    rows = docs.withColumn("_row", F.xxhash64(*docs.columns))
    groups = stored(simhash_groups(rows, shingle_words=3, max_bits=2, keep=("_row",)), "copy-groups")
    own = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    firsts = groups.groupBy("group").agg(F.min(own).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Read from a table, so that adaptive execution can split a very large group in the join.
    firsts = stored(firsts, "first-copies")
    copies = groups.join(firsts, "group").groupBy("doc_id", "_row", own.eqNullSafe(F.col("first")).alias("stays")).agg(F.count("*").alias("n"))
    copies = stored(copies.withColumnsRenamed({"doc_id": "_id", "_row": "_copy"}), "near-copies")
    # Ids of which nothing stays are told by one bit each, so their list is small enough to be sent to the texts for long.
    ids = copies.where("_id is not null").groupBy("_id").agg(F.bool_or("stays").alias("any"))
    bits = ids.where("not any").groupBy(F.expr("shiftright(_id, 6)").alias("_word")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(_id & 63 AS INT))")).alias("_gone"))
    rows = rows.withColumn("_word", F.expr("shiftright(doc_id, 6)")).join(stored(bits, "gone-ids"), "_word", "left")
    rows = rows.where("_gone is null or getbit(_gone, CAST(doc_id & 63 AS INT)) = 0").drop("_word", "_gone")
    # The rest are ids and rows that occur several times.
    some = copies.join(ids.where("any").select("_id"), "_id", "left_semi").union(copies.where("_id is null"))
    some = stored(some.where("not stays or n > 1"), "repeated-ids")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_row") == F.col("_copy"))
    # A row that stays may itself be repeated; only such rows are compared whole.
    once = rows.join(some, same, "left_anti")
    repeated = rows.join(some.where("stays and n > 1"), same, "left_semi").dropDuplicates(["doc_id", "_row"])
    return once.union(repeated).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold.

    A text of which nothing is left goes, as do null and empty ones. Of repeated
    rows the first keeps its passages. n_chars, if there is one, is counted anew;
    other columns may have any names.
    """
    cut = remove_repeated_passages(_aside(docs, "text"), keep=(ASIDE,), window_words=20).where("n_removed < n_words")
    again = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*((again[c] if c in again else F.col(f"{ASIDE}.`{c}`")).alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every piece and its place in a sequence.

    A null or empty text is one closing token. Repeated rows are packed each by
    itself. Other columns than doc_id and text are ignored.
    """
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json").decode(), END_OF_DOCUMENT, 4096)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written and read again."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
