"""Enrichment with farm attributes and daily statistics per farm, day and sensor.

Daily statistics are aggregated from the readings first and joined to the
farms afterwards. Region and crop are attributes of the farm, so grouping by
farm, day and sensor gives the same groups as grouping by all five keys, and
the join then sees one row per farm-day-sensor instead of one per reading.
That removes the skew of a farm that sends a large share of the readings
from the join, and the aggregation itself is partial (map-side combine).
Whether the farm side is broadcast is left to the optimizer and adaptive
execution, which decide from measured sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrapulse.config import SOIL_MOISTURE, TEMPERATURE
from terrapulse.functions.stats import exact_sum, mean_from_sum, round2
from terrapulse.session import shuffle_parts

DAILY_COLUMNS = (
    "farm_id", "date", "sensor_type", "region", "crop_type",
    "reading_value_mean", "reading_value_min", "reading_value_max",
    "reading_value_std", "reading_value_count",
)
DAILY_KEYS = ("farm_id", "date", "sensor_type")


class ColumnClashError(ValueError):
    """Readings and farms share a non-key column name."""


def enrich_readings(clean_readings: DataFrame, clean_farms: DataFrame) -> DataFrame:
    """Every clean reading with its farm's attributes and calendar day.

    A left join on farm_id compared exactly and null-safely: readings of
    unknown farms keep null attributes.
    """
    farm_attrs = [c for c in clean_farms.columns if c != "farm_id"]
    clash = sorted(set(farm_attrs) & set(clean_readings.columns))
    if clash:
        raise ColumnClashError(f"readings and farms share columns: {', '.join(clash)}")
    farms = clean_farms.withColumnRenamed("farm_id", "_farm_key")
    joined = clean_readings.join(
        farms, clean_readings["farm_id"].eqNullSafe(farms["_farm_key"]), "left"
    )
    return joined.select(
        *clean_readings.columns, *farm_attrs, F.to_date("reading_ts").alias("date")
    )


def groupable_readings(enriched: DataFrame) -> DataFrame:
    """Enriched readings whose five daily grouping keys are all present."""
    keys = ("farm_id", "date", "sensor_type", "region", "crop_type")
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return enriched.where(cond).select(
        "reading_id", "farm_id", "sensor_type", "reading_value", "date", "region", "crop_type"
    )


def reading_partials(clean_readings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unrounded sums, counts and extremes per farm, day and sensor type, and per value of the columns in by.

    Covers every clean reading with a farm id, null sensor types included,
    so per-farm counts can be taken from it as well as daily statistics.
    It is one row per farm-day-sensor, far smaller than the readings.
    """
    return (
        clean_readings.where(F.col("farm_id").isNotNull())
        .withColumn("date", F.to_date("reading_ts"))
        # First, as few readings of a task share a farm and day.
        .repartition(shuffle_parts(clean_readings.sparkSession), *DAILY_KEYS, *by)
        .groupBy(*DAILY_KEYS, *by)
        .agg(
            exact_sum(F.col("reading_value")).alias("_sum"),
            F.count("reading_value").alias("reading_value_count"),
            F.min("reading_value").alias("_min"),
            F.max("reading_value").alias("_max"),
            F.stddev_samp("reading_value").alias("_std"),
        )
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """One partial per farm, day and sensor type from those of several batches.

    The deviation comes from those of the parts and how far their means lie
    apart. A group has at most one part for each batch and week of arrival.
    """
    n, mean = F.col("reading_value_count"), mean_from_sum(F.col("_sum"), F.col("reading_value_count"))
    part = F.struct(n.alias("n"), mean.alias("mean"), F.col("_std").alias("std"))
    merged = partials.repartition(shuffle_parts(partials.sparkSession), *DAILY_KEYS).groupBy(*DAILY_KEYS).agg(
        F.sum("_sum").alias("_sum"),
        F.sum(n).alias("reading_value_count"),
        F.min("_min").alias("_min"),
        F.max("_max").alias("_max"),
        F.collect_list(part).alias("_parts"),
    )
    squares = F.aggregate("_parts", F.lit(0.0), lambda total, p: total
                          + F.coalesce(p["std"] * p["std"] * (p["n"] - 1), F.lit(0.0))
                          + p["n"] * (p["mean"] - mean) * (p["mean"] - mean))
    std = F.when(F.size("_parts") == 1, F.col("_parts")[0]["std"]).when(n > 1, F.sqrt(squares / (n - 1)))
    return merged.withColumn("_std", std).drop("_parts")


def groupable_farms(clean_farms: DataFrame) -> DataFrame:
    """Farms that can head a daily row: id, region and crop all present."""
    return clean_farms.where(
        F.col("farm_id").isNotNull() & F.col("region").isNotNull() & F.col("crop_type").isNotNull()
    ).select("farm_id", "region", "crop_type")


def daily_from_partials(partials: DataFrame, clean_farms: DataFrame) -> DataFrame:
    """Rounded daily statistics of the partials whose keys are all present."""
    keyed = partials.where(F.col("sensor_type").isNotNull())
    joined = keyed.join(groupable_farms(clean_farms), "farm_id", "inner")
    return joined.select(
        "farm_id", "date", "sensor_type", "region", "crop_type",
        round2(mean_from_sum(F.col("_sum"), F.col("reading_value_count"))).alias("reading_value_mean"),
        round2(F.col("_min")).alias("reading_value_min"),
        round2(F.col("_max")).alias("reading_value_max"),
        round2(F.col("_std")).alias("reading_value_std"),
        F.col("reading_value_count").cast("long"),
    )


def daily_metrics(clean_readings: DataFrame, clean_farms: DataFrame) -> DataFrame:
    """Rounded daily mean, min, max, sample std and count per farm, day and sensor."""
    return daily_from_partials(reading_partials(clean_readings), clean_farms)


def daily_for_sensor(daily: DataFrame, sensor_type: str) -> DataFrame:
    return daily.where(F.col("sensor_type") == F.lit(sensor_type))


def daily_soil_moisture(daily: DataFrame) -> DataFrame:
    return daily_for_sensor(daily, SOIL_MOISTURE)


def daily_temperature(daily: DataFrame) -> DataFrame:
    return daily_for_sensor(daily, TEMPERATURE)


def sorted_daily(daily: DataFrame) -> DataFrame:
    """Position of each daily row within its farm and sensor type, in date order.

    The window holds one row per day of one farm and sensor, so it stays small
    however many readings a farm sends.
    """
    w = Window.partitionBy("farm_id", "sensor_type").orderBy("date")
    return daily.select(
        "farm_id", "sensor_type", "date", F.row_number().over(w).cast("long").alias("day_index")
    )

