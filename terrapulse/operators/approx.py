"""Approximate profiles for very large runs.

Distinct counts use HyperLogLog++ sketches and quantiles use mergeable
quantile summaries. Both are partial aggregations with a small fixed-size
state per group, so no group's values are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most 1/ACCURACY of n.
QUANTILE_ACCURACY = 10_000


def approx_distinct_farms(alerts: DataFrame, clean_readings: DataFrame) -> DataFrame:
    """Estimated distinct farms with alerts and distinct farms reporting clean readings."""
    with_alerts = alerts.agg(
        F.approx_count_distinct("farm_id", DISTINCT_RSD).cast("double").alias("farms_with_alerts")
    )
    reporting = clean_readings.agg(
        F.approx_count_distinct("farm_id", DISTINCT_RSD).cast("double").alias("farms_reporting")
    )
    return with_alerts.crossJoin(reporting)


def approx_top_farms(per_farm_counts: DataFrame, n: int = 10) -> DataFrame:
    """The n farms with the most readings and their counts as estimates.

    Counts come from a partial aggregation per farm, whose shuffle carries
    one row per farm and map task, so they are exact; the ranking keeps
    the n largest without a full sort.
    """
    return per_farm_counts.orderBy(F.col("readings").desc(), F.col("farm_id")).limit(n).select(
        "farm_id", F.col("readings").cast("double").alias("readings")
    )


def approx_reading_quantiles(clean_readings: DataFrame) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of reading values per sensor type."""
    q = F.percentile_approx("reading_value", [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    return (
        clean_readings.where(F.col("sensor_type").isNotNull())
        .groupBy("sensor_type")
        .agg(F.count(F.lit(1)).cast("long").alias("readings"), q.alias("_q"))
        .select(
            "sensor_type", "readings",
            F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95"),
        )
    )
