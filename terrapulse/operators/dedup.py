"""First-row-wins deduplication in file order.

Rows are dealt out by key before anything is sorted, so a task that reads much
of a table holds none of it in memory. The rows without a key, which form one
group and can be a large part of the lines, would all meet in one task. They are
kept apart: their first row is found with a partial aggregation, for which every
task keeps one row.

Rows that are equal in their ordering columns are copies of one line, so the
first row is well defined and the result does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FILE_ORDER = ("src_file", "src_line")


def first_per_key(df: DataFrame, key: str, order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """One row per distinct key: the row that comes first by `order`."""
    rest = [c for c in df.columns if c != key and c not in order]
    packed = F.min(F.struct(*[F.col(c) for c in (*order, *rest)])).alias("_first")
    known = df.where(F.col(key).isNotNull()).repartition(key).groupBy(key).agg(packed)
    without_key = df.where(F.col(key).isNull()).agg(packed).where(F.col("_first").isNotNull())
    unpacked = [F.col(f"_first.{c}").alias(c) for c in (*order, *rest)]
    no_key = F.lit(None).cast(df.schema[key].dataType).alias(key)
    return known.select(key, *unpacked).union(without_key.select(no_key, *unpacked)).select(*df.columns)


def with_copy_number(df: DataFrame, key: str, order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """All rows with `_copy`: 1 for the row of each key that comes first by `order`, more for every other."""
    known = df.where(F.col(key).isNotNull())
    known = known.withColumn("_copy", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    without_key = df.where(F.col(key).isNull())
    first = without_key.agg(F.min(F.struct(*order)).alias("_kept"))  # one row
    of_line = F.row_number().over(Window.partitionBy(*order).orderBy(*order))
    copy = F.when(F.struct(*order) == F.col("_kept"), of_line).otherwise(2)
    return known.union(without_key.crossJoin(F.broadcast(first)).withColumn("_copy", copy).drop("_kept"))


def kept_positions(df: DataFrame, key: str, order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """Per key, the ordering values of its kept row, as `_kept` struct."""
    return df.groupBy(key).agg(F.min(F.struct(*order)).alias("_kept"))


def duplicate_rows(df: DataFrame, key: str, order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """Every input row that first-row-wins deduplication drops, repeats included.

    Identical lines are first counted (one shuffle on the whole row, which is
    nearly unique), then matched to their key's kept position. The kept line
    contributes its extra copies; every other line contributes all of them.
    A `_kept` struct column carries the ordering values of the kept row.
    """
    lines = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    kept = kept_positions(lines, key, order).withColumnRenamed(key, "_key")
    matched = lines.join(kept, lines[key].eqNullSafe(kept["_key"]), "inner").drop("_key")
    is_kept_line = F.struct(*order) == F.col("_kept")
    dropped = F.col("_copies") - F.when(is_kept_line, 1).otherwise(0)
    return (
        matched.withColumn("_dropped", dropped)
        .where(F.col("_dropped") > 0)
        .withColumn("_n", F.explode(F.sequence(F.lit(1), F.col("_dropped").cast("int"))))
        .drop("_copies", "_dropped", "_n")
    )


def duplicates_removed(df: DataFrame, key: str) -> DataFrame:
    """One row: how many rows deduplication removes (rows minus distinct keys)."""
    return df.agg(
        (F.count(F.lit(1)) - F.count_distinct(F.struct(F.col(key)))).alias("duplicates_removed")
    )
