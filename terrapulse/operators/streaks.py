"""Runs of consecutive dry days and the low soil moisture alerts built from them.

The input is the daily soil table, which holds at most one row per farm and
calendar day. Every window here is partitioned by farm (plus any sweep
parameter) and ordered by date, so a window partition is bounded by the
number of days in the data, not by how many readings a farm sends. The
grouping that follows a window reuses its partitioning, so the whole chain
costs a single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrapulse.config import DEFAULT_RULES, AlertRules
from terrapulse.functions.stats import exact_mean, round2

ALERT_COLUMNS = (
    "farm_id", "start_date", "end_date", "consecutive_days", "avg_moisture",
    "region", "crop_type", "severity",
)
STREAK_COLUMNS = ("farm_id", "start_date", "end_date", "consecutive_days", "mean_moisture")


def _farm_window(by: Sequence[str] = ()):
    return Window.partitionBy(*by, "farm_id").orderBy("date")


def low_moisture_days(daily_soil: DataFrame, low: float = DEFAULT_RULES.low) -> DataFrame:
    """Daily soil rows whose rounded mean is strictly below `low`."""
    return daily_soil.where(F.col("reading_value_mean") < F.lit(float(low))).select(
        "farm_id", "date", "region", "crop_type", "reading_value_mean", "reading_value_count"
    )


def with_day_gap(low_days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Adds date_diff: days since the farm's previous low day, null on its first."""
    prev = F.lag("date").over(_farm_window(by))
    return low_days.withColumn("date_diff", F.datediff(F.col("date"), prev))


def with_streak_id(gapped: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Adds streak_id: running count of days whose gap is not exactly one.

    A null gap (the farm's first low day) counts as a break, so the first
    run is 1 and consecutive dates share a label.
    """
    breaks = F.when(F.col("date_diff") == 1, 0).otherwise(1)
    running = F.sum(breaks).over(
        _farm_window(by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return gapped.withColumn("streak_id", running.cast("long"))


def streak_stats(low_days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every maximal run of consecutive low days per farm, with span and mean.

    Also carries region and crop_type (constant per farm) and the unrounded
    mean for grading.
    """
    labelled = with_streak_id(with_day_gap(low_days, by), by)
    return labelled.groupBy(*by, "farm_id", "streak_id").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).cast("long").alias("consecutive_days"),
        exact_mean(F.col("reading_value_mean")).alias("mean_moisture"),
        F.any_value("region").alias("region"),
        F.any_value("crop_type").alias("crop_type"),
    )


def min_streak_length(streaks: DataFrame, days: int = DEFAULT_RULES.days) -> DataFrame:
    return streaks.where(F.col("consecutive_days") >= F.lit(int(days)))


def grade_alerts(long_streaks: DataFrame, critical: float, by: Sequence[str] = ()) -> DataFrame:
    """Alert rows from runs that are long enough; severity tests the unrounded mean."""
    severity = F.when(F.col("mean_moisture") < F.lit(float(critical)), "CRITICAL").otherwise("WARNING")
    return long_streaks.select(
        *by,
        "farm_id", "start_date", "end_date", "consecutive_days",
        round2(F.col("mean_moisture")).alias("avg_moisture"),
        "region", "crop_type", severity.alias("severity"),
    )


def low_moisture_alerts(daily_soil: DataFrame, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """One alert per maximal run of at least `rules.days` dry days per farm."""
    streaks = streak_stats(low_moisture_days(daily_soil, rules.low))
    return grade_alerts(min_streak_length(streaks, rules.days), rules.critical)


def alert_threshold_sweep(
    daily_soil: DataFrame,
    low_thresholds: Sequence[float],
    min_days: Sequence[int],
    critical: float = DEFAULT_RULES.critical,
) -> DataFrame:
    """Alert counts for every pair of low threshold and minimum run length.

    Runs are found once per threshold (the daily soil rows are replicated
    once per threshold and windowed by threshold and farm); each run then
    counts for every minimum length it reaches. The grid is a parameter, so
    every pair gets a row even when it has no alerts.
    """
    spark = daily_soil.sparkSession
    lows = F.array(*[F.lit(float(t)) for t in low_thresholds])
    per_threshold = daily_soil.withColumn("low_threshold", F.explode(lows)).where(
        F.col("reading_value_mean") < F.col("low_threshold")
    )
    streaks = streak_stats(per_threshold.select(
        "low_threshold", "farm_id", "date", "region", "crop_type", "reading_value_mean",
    ), by=("low_threshold",))
    lengths = F.array(*[F.lit(int(d)) for d in min_days])
    counted = (
        streaks.withColumn("min_days", F.explode(lengths))
        .where(F.col("consecutive_days") >= F.col("min_days"))
        .groupBy("low_threshold", "min_days")
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            F.count_distinct("farm_id").alias("farms"),
            F.count_if(F.col("mean_moisture") < F.lit(float(critical))).alias("critical_alerts"),
        )
    )
    grid = spark.createDataFrame(
        [(float(t), int(d)) for t in low_thresholds for d in min_days],
        "low_threshold double, min_days int",
    )
    return grid.join(counted, ["low_threshold", "min_days"], "left").select(
        "low_threshold", "min_days",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("alerts", "farms", "critical_alerts")],
    )
