"""Dropping lines that many documents repeat, told by bitmaps instead of rewritten texts.

Every line that counts is stood for by a 128-bit hash, its document and its
place. These rows are dealt out by ranges of hash and document and sorted
within a range, so a line's occurrences follow each other from its largest
document down, and a line that a third of all documents hold is spread over
several ranges. What a range says about a line is one row: in how many
documents it stands there, and the first one. These rows together tell which
document keeps the line. The others lose it: their lines are marked in one
bitmap for each document that loses any. The texts themselves are never moved
for this.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrapulse.llm.store import stored

#: White space that doesn't count at the ends of a line.
SPACES = " \t\n\v\f\r"
BITS = 64
_LINE = ("h1", "h2")


def line_keys(text: Column) -> Column:
    """What the lines of a text are compared by: no white space at the ends, A-Z as a-z."""
    def key(line: Column) -> Column:
        bare = F.btrim(line, F.lit(SPACES))
        # lower() also changes letters beyond A-Z, which plain ASCII has none of.
        return F.when(F.length(bare) == F.octet_length(bare), F.lower(bare)).otherwise(F.translate(bare, ascii_uppercase, ascii_lowercase))

    return F.transform(lines_of(text), key)


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def repeated_line_bitmaps(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents that lose lines: id, text_hash, n_dropped and keep.

    Lines whose key has at least min_chars characters and stands in at least
    min_docs documents go, except in the document with the largest id. Bit
    k % 64 of word k // 64 of keep is set if line k stays; lines beyond its last
    word stay. Rows of one id are one document, told apart by the hash of their
    texts; exact copies of a row lose the same lines. A null id counts as the
    smallest. Documents that lose nothing have no row.
    """
    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), F.posexplode(line_keys(text)).alias("line", "key"))
    rows = rows.where(F.length("key") >= min_chars).select("id", "text_hash", "line", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    order = [*_LINE, F.desc_nulls_last("id")]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order, "line").withColumn("part", F.spark_partition_id())
    dealt = stored(dealt, "line-hashes")

    # A document's lines of one hash lie in one range, so the ranges' numbers of documents add up.
    spans = dealt.groupBy("part", *_LINE, "id").agg(F.lit(1).alias("doc")).groupBy("part", *_LINE).agg(F.count("*").alias("n"), F.max("id").alias("top"))
    kept_in = spans.groupBy(*_LINE).agg(F.sum("n").alias("n"), F.max("top").alias("keeper")).where(F.col("n") >= min_docs)
    repeated = spans.select("part", *_LINE).join(kept_in.drop("n"), [*_LINE])
    dropped = dealt.join(repeated, ["part", *_LINE]).where(~F.col("id").eqNullSafe(F.col("keeper")))

    # Exact copies of a row mark the same bits.
    word = F.floor(F.col("line") / BITS).cast("int").alias("word")
    bits = dropped.groupBy("id", "text_hash", word).agg(F.bit_or(F.expr(f"shiftleft(1L, line % {BITS})")).alias("bits"))
    words = bits.groupBy("id", "text_hash").agg(F.sum(F.bit_count("bits")).alias("n_dropped"), F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("w"))
    # Words between two that lose lines keep all of theirs.
    def with_gap(w: Column, k: Column) -> Column:
        before = F.when(k > 0, F.get("w", k - 1)["word"]).otherwise(-1)
        return F.concat(F.array_repeat(F.lit(-1).cast("long"), w["word"] - before - 1), F.array(F.bitwise_not(w["bits"])))

    keep = F.flatten(F.transform("w", with_gap))
    return words.select("id", "text_hash", "n_dropped", keep.alias("keep"))


def kept_lines(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the lines that its bitmap drops: id_col, text, n_lines (before) and n_dropped.

    The rest of the lines is joined by line feeds. A null text counts as empty.
    Rows keep their number; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("_id"), text.alias("_text"), F.xxhash64(F.col(text_col).cast("string")).alias("_hash"))
    joined = rows.join(bitmaps, rows["_id"].eqNullSafe(bitmaps["id"]) & (rows["_hash"] == bitmaps["text_hash"]), "left")

    def stays(line: Column, k: Column) -> Column:
        return F.coalesce(F.getbit(F.get("keep", F.floor(k / BITS).cast("int")), k % BITS) == 1, F.lit(True))

    rest = F.array_join(F.filter(lines_of(F.col("_text")), stays), "\n")
    return joined.select(
        F.col("_id").alias(id_col),
        F.when(F.col("keep").isNull(), F.col("_text")).otherwise(rest).alias("text"),
        (F.length("_text") - F.length(F.replace("_text", F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
    )
