"""Roll-ups of the daily tables and alerts: dashboard panels, KPIs and rankings.

Averages here are unweighted means of the rounded daily farm means (each
farm-day counts once), computed exactly and left unrounded unless stated.
Inputs are the daily tables or the alerts, which are far smaller than the
readings, and every grouping is a partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrapulse.config import SOIL_MOISTURE, TEMPERATURE
from terrapulse.functions.stats import exact_mean, percent_one_decimal, round2


def distinct_farms(daily_soil: DataFrame) -> DataFrame:
    return daily_soil.select("farm_id").distinct()


def first_farm_attributes(daily_soil: DataFrame) -> DataFrame:
    """Region and crop of each farm's earliest soil day."""
    first = F.min_by(F.struct("region", "crop_type"), F.col("date"))
    return daily_soil.groupBy("farm_id").agg(first.alias("_a")).select(
        "farm_id", F.col("_a.region").alias("region"), F.col("_a.crop_type").alias("crop_type")
    )


def moisture_by_region(daily_soil: DataFrame) -> DataFrame:
    return daily_soil.groupBy("region").agg(
        exact_mean(F.col("reading_value_mean")).alias("avg_moisture")
    )


def moisture_by_crop(daily_soil: DataFrame) -> DataFrame:
    return daily_soil.groupBy("crop_type").agg(
        exact_mean(F.col("reading_value_mean")).alias("avg_moisture"),
        F.count(F.lit(1)).cast("long").alias("farm_days"),
    )


def temperature_trend(daily_temp: DataFrame) -> DataFrame:
    return daily_temp.groupBy("date").agg(
        exact_mean(F.col("reading_value_mean")).alias("avg_temperature")
    )


def region_moisture_trend(daily_soil: DataFrame) -> DataFrame:
    return daily_soil.groupBy("region", "date").agg(
        exact_mean(F.col("reading_value_mean")).alias("avg_moisture"),
        F.count(F.lit(1)).cast("long").alias("farms"),
    )


def readings_per_farm(clean_readings: DataFrame) -> DataFrame:
    """Clean readings per non-null farm_id, known to the registry or not."""
    return (
        clean_readings.where(F.col("farm_id").isNotNull())
        .groupBy("farm_id")
        .agg(F.count(F.lit(1)).cast("long").alias("readings"))
    )


def readings_per_farm_from_partials(partials: DataFrame) -> DataFrame:
    """Clean readings per farm id, summed from per farm-day-sensor partials."""
    return partials.groupBy("farm_id").agg(
        F.sum("reading_value_count").cast("long").alias("readings")
    )


def first_ten_farms(per_farm: DataFrame, n: int = 10) -> DataFrame:
    """The n lowest farm ids in byte order with their counts (not the busiest)."""
    return per_farm.orderBy("farm_id").limit(n)


def top_farms_by_readings(per_farm: DataFrame, n: int = 10) -> DataFrame:
    """The n busiest farms, ties by farm_id; place numbers them 1..n."""
    top = per_farm.orderBy(F.col("readings").desc(), F.col("farm_id")).limit(n)
    place = F.row_number().over(Window.orderBy(F.col("readings").desc(), F.col("farm_id")))
    return top.select("farm_id", "readings", place.cast("int").alias("place"))


def unmatched_readings_report(clean_readings: DataFrame, clean_farms: DataFrame) -> DataFrame:
    """Clean readings that the daily tables leave out, counted by cause.

    Readings are first counted per farm id and sensor-type presence, so the
    join to the registry sees one row per farm rather than one per reading.
    """
    per_farm = clean_readings.groupBy(
        "farm_id", F.col("sensor_type").isNull().alias("no_sensor")
    ).agg(F.count(F.lit(1)).alias("n"))
    farms = clean_farms.select(
        F.col("farm_id").alias("_fid"),
        F.col("region").isNull().alias("no_region"),
        F.col("crop_type").isNull().alias("no_crop"),
        F.lit(True).alias("known"),
    )
    joined = per_farm.join(farms, per_farm["farm_id"].eqNullSafe(farms["_fid"]), "left")
    known = F.coalesce(F.col("known"), F.lit(False))
    causes = {
        "null_farm_id": F.col("farm_id").isNull(),
        "unknown_farm": F.col("farm_id").isNotNull() & ~known,
        "null_region": known & F.col("no_region"),
        "null_crop_type": known & F.col("no_crop"),
        "null_sensor_type": F.col("no_sensor"),
    }
    any_cause = F.lit(False)
    for cond in causes.values():
        any_cause = any_cause | F.coalesce(cond, F.lit(False))
    causes["any"] = any_cause
    sums = joined.agg(*[
        F.coalesce(F.sum(F.when(F.coalesce(cond, F.lit(False)), F.col("n"))), F.lit(0))
        .cast("long").alias(name)
        for name, cond in causes.items()
    ])
    stack = ", ".join(f"'{name}', `{name}`" for name in causes)
    return sums.selectExpr(f"stack({len(causes)}, {stack}) as (cause, readings)")


def alert_kpis(alerts: DataFrame) -> DataFrame:
    return alerts.agg(
        F.count_distinct("farm_id").cast("long").alias("farms_with_alerts"),
        F.count(F.lit(1)).cast("long").alias("total_alerts"),
        F.count_if(F.col("severity") == "CRITICAL").cast("long").alias("critical_alerts"),
        F.count_if(F.col("severity") == "WARNING").cast("long").alias("warning_alerts"),
    )


def overall_averages(daily: DataFrame) -> DataFrame:
    """Mean of all daily soil means and of all daily temperature means, rounded."""
    def mean_of(sensor):
        return round2(exact_mean(F.when(F.col("sensor_type") == sensor, F.col("reading_value_mean"))))

    return daily.where(F.col("sensor_type").isin(SOIL_MOISTURE, TEMPERATURE)).agg(
        mean_of(SOIL_MOISTURE).alias("avg_soil_moisture"),
        mean_of(TEMPERATURE).alias("avg_temperature"),
    )


def most_affected_region(alerts: DataFrame) -> DataFrame:
    """The region with most alerts; ties go to the region with the smallest farm_id."""
    return (
        alerts.groupBy("region")
        .agg(F.count(F.lit(1)).cast("long").alias("alerts"), F.min("farm_id").alias("_first"))
        .orderBy(F.col("alerts").desc(), F.col("_first"))
        .limit(1)
        .select("region", "alerts")
    )


def alerts_by_region_severity(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("region", "severity").agg(
        F.count(F.lit(1)).cast("long").alias("alerts"),
        F.count_distinct("farm_id").cast("long").alias("farms"),
    )


def severity_distribution(alerts: DataFrame) -> DataFrame:
    """Alerts per severity and their one-decimal percentage share."""
    counts = alerts.groupBy("severity").agg(F.count(F.lit(1)).cast("long").alias("alerts"))
    total = counts.agg(F.sum("alerts").alias("_total"))
    return counts.crossJoin(total).select(
        "severity", "alerts", percent_one_decimal(F.col("alerts"), F.col("_total")).alias("pct")
    )


def dashboard_data(
    by_region: DataFrame, trend: DataFrame, severity: DataFrame, first_ten: DataFrame
) -> DataFrame:
    """The four dashboard panels as one long table of chart, label and amount."""
    def panel(df, chart, label, amount):
        return df.select(
            F.lit(chart).alias("chart"), label.alias("label"), amount.cast("double").alias("amount")
        )

    return (
        panel(by_region, "moisture_by_region", F.col("region"), F.col("avg_moisture"))
        .unionByName(panel(trend, "temperature_trend", F.date_format("date", "yyyy-MM-dd"),
                           F.col("avg_temperature")))
        .unionByName(panel(severity, "severity_distribution", F.col("severity"), F.col("pct")))
        .unionByName(panel(first_ten, "first_ten_farms", F.col("farm_id"), F.col("readings")))
    )


def soil_coverage_gaps(daily_soil: DataFrame) -> DataFrame:
    """Per farm: span of soil days and how many days inside it have no data."""
    return daily_soil.groupBy("farm_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).cast("long").alias("days_with_data"),
    ).withColumn(
        "missing_days",
        (F.datediff("last_date", "first_date") + 1 - F.col("days_with_data")).cast("long"),
    )


def reading_lateness(clean_with_arrival: DataFrame) -> DataFrame:
    """Clean readings per whole-day delay between reading day and arrival day."""
    lateness = F.datediff(F.to_date("ingested_at"), F.to_date("reading_ts")).cast("int")
    return clean_with_arrival.groupBy(lateness.alias("lateness_days")).agg(
        F.count(F.lit(1)).cast("long").alias("readings")
    )
