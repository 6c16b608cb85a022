"""Alerts that call for action now, and dry land by region."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORKLIST_COLUMNS = (
    "priority", "farm_id", "region", "crop_type", "area_hectares", "start_date", "end_date",
    "consecutive_days", "avg_moisture", "severity",
)
#: The worst alert first. CRITICAL comes before WARNING in the alphabet too.
WORST_FIRST = ("severity", "avg_moisture", "farm_id")


def open_alerts(alerts: DataFrame, daily_soil: DataFrame, farms: DataFrame) -> DataFrame:
    """Alerts that last until their farm's latest soil day, with the farm's area."""
    latest = daily_soil.groupBy("farm_id").agg(F.max("date").alias("end_date"))
    return alerts.join(latest, ["farm_id", "end_date"]).join(farms.select("farm_id", "area_hectares"), "farm_id", "left")


def range_parts(rows: DataFrame, order: tuple[str, ...], parts: int) -> DataFrame:
    """The rows dealt into ranges of their order, with the number of the range as part. To be stored before numbering."""
    return rows.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id())


def number_rows(parted: DataFrame, order: tuple[str, ...], name: str) -> DataFrame:
    """Stored range_parts numbered from 1 without gaps.

    Each range is numbered by itself and starts after the rows of those before
    it, so no task sees more than one range. Only the ranges' sizes are summed up
    in one place.
    """
    sizes = parted.groupBy("part").agg(F.count("*").alias("size"))
    before = sizes.alias("a").join(sizes.alias("b"), F.col("b.part") < F.col("a.part"), "left")
    before = before.groupBy("a.part").agg(F.coalesce(F.sum("b.size"), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return parted.join(F.broadcast(before), "part").withColumn(name, F.col("before") + place).drop("part", "before")


def regional_dry_land(alerts: DataFrame, daily_soil: DataFrame, farms: DataFrame) -> DataFrame:
    """Per region and day, farms and hectares that report soil moisture, and those of them within an alert."""
    days = alerts.select("farm_id", "severity", F.explode(F.sequence("start_date", "end_date")).alias("date"))
    area = farms.select("farm_id", F.coalesce("area_hectares", F.lit(0)).alias("area"))
    rows = daily_soil.select("farm_id", "date", "region").join(days, ["farm_id", "date"], "left").join(area, "farm_id", "left")
    dry = F.col("severity").isNotNull()
    return rows.groupBy("region", "date").agg(
        F.count("*").alias("farms_reporting"),
        F.count_if(dry).alias("farms_dry"),
        F.count_if(F.col("severity") == "CRITICAL").alias("farms_critical"),
        F.coalesce(F.sum("area"), F.lit(0)).alias("hectares_reporting"),
        F.coalesce(F.sum(F.when(dry, F.col("area"))), F.lit(0)).alias("hectares_dry"),
    )
