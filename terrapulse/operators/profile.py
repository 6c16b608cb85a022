"""Column profiles that can be merged, so that a longer span needs no second look at the lines.

A profile holds counts and three sketches per column: one of distinct values,
one of frequent values and one of quantiles. Those of several days merge into
that of the whole span, with the same error bounds. The size of a profile does
not depend on the number of lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of the sketches: distinct values are off by about 1 %, shares of frequent values by less than 0.1 %, and ranks by about 0.3 %.
DISTINCT_LOG_SIZE, TRACKED_VALUES, QUANTILE_SIZE = 14, 2048, 1000
#: A value is frequent if it fills this share of the lines.
FREQUENT_SHARE = 0.0075
PROFILE_COLUMNS = (
    "source", "column_name", "span", "lines", "null_cells", "distinct_values", "frequent_values", "p05", "p50", "p95",
)


def column_sketches(lines: DataFrame, columns: Sequence[str], number: tuple[str, Column], by: Sequence[str] = ()) -> DataFrame:
    """Profiles of columns, one row per column and value of the columns in by, in one pass over the lines.

    number names the column that quantiles are kept of and gives its numbers.
    """
    def of(name: str) -> list[Column]:
        text = F.col(name).cast("string")
        return [
            F.count(name).alias(f"{name}_filled"),
            F.hll_sketch_agg(text, DISTINCT_LOG_SIZE).alias(f"{name}_distinct"),
            F.expr(f"approx_top_k_accumulate(CAST(`{name}` AS STRING), {TRACKED_VALUES})").alias(f"{name}_frequent"),
        ]

    name, value = number
    wide = lines.withColumn("_number", value).groupBy(*by).agg(
        F.count(F.lit(1)).alias("lines"),
        F.kll_sketch_agg_double("_number", QUANTILE_SIZE).alias("numbers"),
        F.count("_number").alias("n_numbers"),
        *(c for name in columns for c in of(name)),
    )
    none = F.lit(None)
    rows = F.array(*(
        F.struct(
            F.lit(c).alias("column_name"),
            (F.col("lines") - F.col(f"{c}_filled")).alias("null_cells"),
            F.col(f"{c}_distinct").alias("distinct"),
            F.col(f"{c}_frequent").alias("frequent"),
            (F.when(F.col("n_numbers") > 0, F.col("numbers")) if c == name else none.cast("binary")).alias("numbers"),
        )
        for c in columns
    ))
    return wide.select(*by, "lines", F.inline(rows))


def merged_profiles(profiles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Profiles of longer spans from those of their parts."""
    return profiles.groupBy("column_name", *by).agg(
        F.sum("lines").alias("lines"),
        F.sum("null_cells").alias("null_cells"),
        F.hll_union_agg("distinct").alias("distinct"),
        F.expr(f"approx_top_k_combine(frequent, {TRACKED_VALUES})").alias("frequent"),
        F.kll_merge_agg_double("numbers", QUANTILE_SIZE).alias("numbers"),
        F.count("numbers").alias("n_numbers"),
    ).withColumn("numbers", F.when(F.col("n_numbers") > 0, F.col("numbers"))).drop("n_numbers")


def described(profiles: DataFrame, source: str, span: Column) -> DataFrame:
    """What the profiles say, in plain columns."""
    likely = F.expr(f"approx_top_k_estimate(frequent, {TRACKED_VALUES})")
    often = F.filter(likely, lambda f: f["item"].isNotNull() & (f["count"] >= FREQUENT_SHARE * F.col("lines")))
    return profiles.select(
        F.lit(source).alias("source"), "column_name", span.alias("span"), "lines", "null_cells",
        F.when(F.col("null_cells") == F.col("lines"), 0.0).otherwise(F.hll_sketch_estimate("distinct").cast("double")).alias("distinct_values"),
        F.transform(often, lambda f: f["item"]).alias("frequent_values"),
        *(F.kll_sketch_get_quantile_double("numbers", F.lit(q)).alias(name) for name, q in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95))),
    )
