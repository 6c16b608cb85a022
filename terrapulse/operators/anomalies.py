"""Learned anomaly flags for daily soil moisture.

Each farm's model is a robust baseline learned from its own daily soil
moisture means: their median, and how far its days usually are from it. The
usual distance is the median absolute deviation, scaled to a standard
deviation; where that is 0, as more than half of the days are equal, it is the
mean absolute deviation, scaled likewise. It is blended with the average of all
farms, which weighs as much as a week of the farm's own days, so that a farm
with few days is judged too, but mostly by what is usual elsewhere. A farm-day
is anomalous when it is more than 3.5 such distances away.

A farm's daily table holds at most one row per day, so the exact medians
per farm work on bounded groups however many readings the farm sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Standard deviations of a normal distribution in a median and a mean absolute deviation.
MEDIAN_SCALE, MEAN_SCALE = 1 / 0.6745, 1.2533
DEFAULT_THRESHOLD = 3.5
#: Days of its own that the average of all farms weighs as much as.
POOL_DAYS = 7

ANOMALY_COLUMNS = (
    "farm_id", "date", "reading_value_mean", "baseline_median", "baseline_deviation",
    "anomaly_score", "direction",
)


def fit_baselines(daily_soil: DataFrame) -> DataFrame:
    """Per farm: median of its daily means, and their usual distance from it."""
    medians = daily_soil.groupBy("farm_id").agg(F.median("reading_value_mean").alias("baseline_median"))
    distance = F.abs(F.col("reading_value_mean") - F.col("baseline_median"))
    spreads = (
        daily_soil.join(medians, "farm_id")
        .groupBy("farm_id", "baseline_median")
        .agg(F.count("*").alias("days"), F.median(distance).alias("mad"), F.avg(distance).alias("mean"))
        .withColumn("own", F.when(F.col("mad") > 0, F.col("mad") * MEDIAN_SCALE).otherwise(F.col("mean") * MEAN_SCALE))
    )
    pool = spreads.agg(F.avg("own").alias("usual"))
    blended = (F.col("days") * F.col("own") + POOL_DAYS * F.col("usual")) / (F.col("days") + POOL_DAYS)
    return spreads.crossJoin(pool).select("farm_id", "baseline_median", blended.alias("baseline_deviation"))


def score_days(daily_soil: DataFrame, baselines: DataFrame) -> DataFrame:
    """Every soil farm-day with its distance from the baseline, in usual distances."""
    distance = F.abs(F.col("reading_value_mean") - F.col("baseline_median"))
    return daily_soil.join(baselines, "farm_id").select(
        "farm_id", "date", "reading_value_mean", "baseline_median", "baseline_deviation",
        F.when(F.col("baseline_deviation") > 0, distance / F.col("baseline_deviation")).otherwise(0.0).alias("anomaly_score"),
        F.when(F.col("reading_value_mean") < F.col("baseline_median"), "low")
        .otherwise("high").alias("direction"),
    )


def learned_moisture_anomalies(daily_soil: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Soil farm-days whose moisture is far from the farm's learned baseline."""
    scored = score_days(daily_soil, fit_baselines(daily_soil))
    return scored.where(F.col("anomaly_score") > F.lit(float(threshold))).select(*ANOMALY_COLUMNS)
