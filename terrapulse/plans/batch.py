"""The batch stages as lazy DataFrame bundles: clean, then transform.

Each stage returns named DataFrames that share one logical plan; nothing is
computed until a caller writes or collects a result. Callers that run
several actions over a bundle persist the shared inputs themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from terrapulse.config import DEFAULT_RULES, READING_COLUMNS, AlertRules
from terrapulse.operators import cleaning, daily, quality, streaks
from terrapulse.sources import tables
from terrapulse.sources.csv import read_farms_csv, read_readings_csv


@dataclass(frozen=True)
class RawInputs:
    """Scanned raw sources: null tokens nulled, file positions kept."""

    farms: DataFrame
    readings: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str, keep_arrival: bool = False) -> RawInputs:
        return cls(
            tables.load_farms(spark, tables_dir),
            tables.load_readings(spark, tables_dir, keep_arrival),
        )

    @classmethod
    def load_csv(cls, spark: SparkSession, farms: str, readings: str, **options) -> RawInputs:
        """Sources from landed CSV files; farms and readings are files or folders."""
        return cls(read_farms_csv(spark, farms, **options), read_readings_csv(spark, readings, **options))


@dataclass(frozen=True)
class CleanInputs:
    """Output of the cleaning stage."""

    farms: DataFrame
    readings: DataFrame
    quality_report: DataFrame


@dataclass(frozen=True)
class TransformBundle:
    """Output of the transform stage, all from one shared set of clean inputs."""

    merged: DataFrame
    daily_metrics: DataFrame
    daily_soil_moisture: DataFrame
    daily_temperature: DataFrame
    low_moisture_alerts: DataFrame


def clean_inputs(raw: RawInputs) -> CleanInputs:
    """Deduplicate and type farms and readings and derive the quality counters.

    Readings are deduplicated and parsed once; the clean readings and the
    counters both come from those kept first copies.
    """
    readings = raw.readings.select(*READING_COLUMNS, "src_file", "src_line")
    typed = cleaning.typed_readings(readings, keep_raw=False)
    return CleanInputs(
        farms=cleaning.clean_farms(raw.farms),
        readings=typed.where(cleaning.is_valid_reading()).select(*READING_COLUMNS),
        quality_report=quality.quality_report_from_typed(raw.farms, readings, typed),
    )


def transform(clean: CleanInputs, rules: AlertRules = DEFAULT_RULES) -> TransformBundle:
    """Join, aggregate by day, split soil moisture and temperature, find alerts."""
    metrics = daily.daily_metrics(clean.readings, clean.farms)
    soil = daily.daily_soil_moisture(metrics)
    return TransformBundle(
        merged=daily.enrich_readings(clean.readings, clean.farms),
        daily_metrics=metrics,
        daily_soil_moisture=soil,
        daily_temperature=daily.daily_temperature(metrics),
        low_moisture_alerts=streaks.low_moisture_alerts(soil, rules),
    )
