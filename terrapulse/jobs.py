"""Runnable jobs: one function per query, each taking (spark, tables_dir).

tables_dir is a folder holding the raw tables as Parquet (farms,
sensor_readings and landing_files). Every job reads them whole and returns
a DataFrame. Jobs whose result is a stored artefact write it first and
return what they wrote. No job brings data rows to the driver; the
incremental and streaming jobs only fetch small control values (a batch's
file names and the calendar dates it touches).
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from datetime import date, datetime
from typing import TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from terrapulse.config import (
    DEFAULT_RULES,
    FARM_COLUMNS,
    FARMS_SOURCE_NAME,
    HUMIDITY,
    READING_COLUMNS,
    READINGS_SOURCE_NAME,
    SENSOR_TYPE_RECODE,
    SWEEP_LOW_THRESHOLDS,
    SWEEP_MIN_DAYS,
    AlertRules,
)
from terrapulse.functions.parsing import coerce_numeric as parsed_number
from terrapulse.operators import (
    anomalies,
    approx,
    cleaning,
    daily,
    forecast,
    history,
    landing,
    profile,
    quality,
    rollups,
    streaks,
    worklist,
)
from terrapulse.plans.batch import RawInputs, clean_inputs as _clean_stage, transform
from terrapulse.plans.full_run import run_pipeline
from terrapulse.plans.incremental import IncrementalTables, refresh_daily_from_landing
from terrapulse.plans.withdrawal import WithdrawableDaily
from terrapulse.streaming.alert_revisions import AlertRevisionLog
from terrapulse.streaming.readings import ARRIVAL_ORDER, reading_stream, run_until_caught_up
from terrapulse.streaming.silences import SilenceWatch
from terrapulse.session import fresh_state_dir, shuffle_parts
from terrapulse.sources import sinks, tables
from terrapulse.sources.csv import read_damaged_readings_csv


StreamState = TypeVar("StreamState", IncrementalTables, SilenceWatch)


def _written(df: DataFrame, output_dir: str | None, name: str, fmt: str = "parquet") -> DataFrame:
    """Writes a job's table (Parquet or JSON records) and returns it read back.

    The table goes to output_dir, or to a new folder below the session's
    checkpoint folder. Reading back with the table's own schema keeps
    column order and types.
    """
    spark = df.sparkSession
    path = output_dir or fresh_state_dir(spark, name)
    if fmt == "json":
        sinks.write_json_records(df, path)
        return spark.read.schema(df.schema).json(path)
    sinks.write_table(df, path)
    return spark.read.parquet(path)


def _raw(spark: SparkSession, tables_dir: str) -> RawInputs:
    return RawInputs.load(spark, tables_dir)


def _clean_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_readings(tables.load_readings(spark, tables_dir))


def _clean_farms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_farms(tables.load_farms(spark, tables_dir))


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.daily_metrics(_clean_readings(spark, tables_dir), _clean_farms(spark, tables_dir))


def _soil(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.daily_soil_moisture(_daily(spark, tables_dir))


def _temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.daily_temperature(_daily(spark, tables_dir))


def _alerts(spark: SparkSession, tables_dir: str, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    return streaks.low_moisture_alerts(_soil(spark, tables_dir), rules)


# Sources ---------------------------------------------------------------------

def scan_farms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw farm registry lines with null tokens nulled and file positions kept."""
    return tables.load_farms(spark, tables_dir)


def scan_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw sensor reading lines as text with null tokens nulled and positions kept."""
    return tables.load_readings(spark, tables_dir)


# Cleaning --------------------------------------------------------------------

def dedup_farms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First registry line per farm_id in file order."""
    return cleaning.dedup_farms(tables.load_farms(spark, tables_dir))


def dedup_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First line per reading_id in file order, before any validation."""
    return cleaning.dedup_readings(tables.load_readings(spark, tables_dir))


def recode_sensor_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw sensor label with its cleaned value and row count."""
    return cleaning.recode_sensor_type_table(tables.read_table(spark, tables_dir, "sensor_readings"))


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw reading value text with its parsed number and row count."""
    return cleaning.coerce_numeric_table(tables.read_table(spark, tables_dir, "sensor_readings"))


def parse_reading_ts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw reading time text with its parsed local time and row count."""
    return cleaning.parse_reading_ts_table(tables.read_table(spark, tables_dir, "sensor_readings"))


def farm_date_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw farm start date text, its parsed date and whether it would fail a run."""
    return cleaning.farm_date_check(tables.read_table(spark, tables_dir, "farms"))


def clean_farms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated, typed farms; fails on a malformed start date in a kept row."""
    return _clean_farms(spark, tables_dir)


def clean_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated, repaired, parsed and validated sensor readings."""
    return _clean_readings(spark, tables_dir)


def rejected_readings(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Quarantine: every raw reading row that cleaning removes, with the reason, written as a table."""
    rejected = cleaning.rejected_readings(tables.load_readings(spark, tables_dir))
    return _written(rejected, output_dir, "rejected_readings")


def dropped_farm_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry lines dropped by deduplication, against the kept line of the farm."""
    return cleaning.dropped_farm_rows(tables.load_farms(spark, tables_dir))


def farm_quality_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region, farms kept, farms with a bad date on a dropped line, and farms lacking region or crop."""
    return cleaning.farm_quality_overview(tables.load_farms(spark, tables_dir))


def clean_inputs(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The cleaning stage; returns the clean readings.

    The stage's clean farms table and its quality counters are written
    below output_dir (or a new folder below the checkpoint folder); a
    malformed start date in a kept farm row fails it before that.
    """
    raw = _raw(spark, tables_dir)
    cleaning.check_farm_dates(raw.farms)
    stage = _clean_stage(raw)
    root = output_dir or fresh_state_dir(spark, "clean_inputs")
    sinks.write_table(stage.farms, f"{root}/clean_farms")
    sinks.write_table(stage.quality_report, f"{root}/quality_report")
    return stage.readings


# Enrichment and daily tables ------------------------------------------------

def enrich_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean readings with farm attributes and calendar day; unknown farms kept."""
    return daily.enrich_readings(_clean_readings(spark, tables_dir), _clean_farms(spark, tables_dir))


def groupable_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched readings whose five daily grouping keys are all present."""
    return daily.groupable_readings(enrich_readings(spark, tables_dir))


def daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily statistics per farm, day and sensor type."""
    return _daily(spark, tables_dir)


def daily_soil_moisture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily soil moisture statistics per farm and day."""
    return _soil(spark, tables_dir)


def daily_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily temperature statistics per farm and day."""
    return _temperature(spark, tables_dir)


def daily_humidity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily humidity statistics per farm and day."""
    return daily.daily_for_sensor(_daily(spark, tables_dir), HUMIDITY)


def sorted_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position of each daily row within its farm and sensor type."""
    return daily.sorted_daily(_daily(spark, tables_dir))


def transform_bundle(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """The transform stage; returns daily soil moisture and temperature rows.

    The merged readings and the alerts are written as tables below output_dir
    (or a new folder below the checkpoint folder).
    """
    stage = _clean_stage(_raw(spark, tables_dir))
    root = output_dir or fresh_state_dir(spark, "transform_bundle")
    merged = _written(daily.enrich_readings(stage.readings, stage.farms), f"{root}/merged_readings", "merged_readings")
    # Every clean reading is in the merged table once, so cleaning need not run again for each output.
    bundle = transform(replace(stage, readings=merged.select(*READING_COLUMNS)), rules)
    sinks.write_table(bundle.low_moisture_alerts, f"{root}/low_moisture_alerts")
    return bundle.daily_soil_moisture.unionByName(bundle.daily_temperature)


# Dry spells and alerts -------------------------------------------------------

def low_moisture_days(spark: SparkSession, tables_dir: str, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """Daily soil rows below the low threshold."""
    return streaks.low_moisture_days(_soil(spark, tables_dir), rules.low)


def day_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days since the farm's previous low day."""
    return streaks.with_day_gap(low_moisture_days(spark, tables_dir)).select(
        "farm_id", "date", "date_diff"
    )


def streak_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run label of each low day within its farm."""
    gapped = streaks.with_day_gap(low_moisture_days(spark, tables_dir))
    return streaks.with_streak_id(gapped).select("farm_id", "date", "streak_id")


def streak_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run of consecutive low days, with its span and mean."""
    return streaks.streak_stats(low_moisture_days(spark, tables_dir)).select(*streaks.STREAK_COLUMNS)


def min_streak_length(spark: SparkSession, tables_dir: str, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """Runs long enough to raise an alert."""
    runs = streaks.streak_stats(low_moisture_days(spark, tables_dir, rules))
    return streaks.min_streak_length(runs, rules.days).select(*streaks.STREAK_COLUMNS)


def low_moisture_alerts(spark: SparkSession, tables_dir: str, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """One graded alert per maximal run of dry days, by default at least three."""
    return _alerts(spark, tables_dir, rules)


def alert_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert counts over a grid of low thresholds and minimum run lengths."""
    return streaks.alert_threshold_sweep(
        _soil(spark, tables_dir), SWEEP_LOW_THRESHOLDS, SWEEP_MIN_DAYS, DEFAULT_RULES.critical
    )


# Quality and lineage ---------------------------------------------------------

def source_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, raw row count and columns of each source."""
    raw = _raw(spark, tables_dir)
    return quality.source_profile(raw.farms, raw.readings)


def duplicate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows removed by deduplication of farms and readings."""
    raw = _raw(spark, tables_dir)
    return quality.duplicate_counts(raw.farms, raw.readings)


def null_cells_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null cells in the reading rows dropped for a missing value or time."""
    return cleaning.null_cells_removed(tables.load_readings(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run's quality counters and constant notes."""
    raw = _raw(spark, tables_dir)
    return quality.quality_report(raw.farms, raw.readings)


def lineage_record(
    spark: SparkSession,
    tables_dir: str,
    execution_timestamp: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """One lineage record for a run started now (or at the given time), written as JSON."""
    raw = _raw(spark, tables_dir)
    started = execution_timestamp or datetime.now().isoformat()
    record = quality.lineage_record(
        quality.source_profile(raw.farms, raw.readings),
        quality.quality_report(raw.farms, raw.readings),
        started,
    )
    return _written(record, output_dir, "lineage_record", fmt="json")


# Roll-ups ---------------------------------------------------------------------

def distinct_farms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Farms with any daily soil moisture data."""
    return rollups.distinct_farms(_soil(spark, tables_dir))


def first_farm_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region and crop of each farm from its earliest soil day."""
    return rollups.first_farm_attributes(_soil(spark, tables_dir))


def moisture_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average soil moisture per region over farm-days."""
    return rollups.moisture_by_region(_soil(spark, tables_dir))


def moisture_by_crop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average soil moisture per crop type over farm-days."""
    return rollups.moisture_by_crop(_soil(spark, tables_dir))


def temperature_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average temperature per day across farms."""
    return rollups.temperature_trend(_temperature(spark, tables_dir))


def region_moisture_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average soil moisture per region and day."""
    return rollups.region_moisture_trend(_soil(spark, tables_dir))


def readings_per_farm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean readings per farm id, known farms or not."""
    return rollups.readings_per_farm(_clean_readings(spark, tables_dir))


def first_ten_farms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten lowest farm ids with their reading counts."""
    return rollups.first_ten_farms(readings_per_farm(spark, tables_dir))


def top_farms_by_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten farms with the most clean readings."""
    return rollups.top_farms_by_readings(readings_per_farm(spark, tables_dir))


def unmatched_readings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean readings left out of the daily tables, by cause."""
    return rollups.unmatched_readings_report(
        _clean_readings(spark, tables_dir), _clean_farms(spark, tables_dir)
    )


def soil_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per farm: span of soil days and missing days inside it."""
    return rollups.soil_coverage_gaps(_soil(spark, tables_dir))


def reading_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean readings per day of delay between reading and arrival."""
    raw = tables.load_readings(spark, tables_dir, keep_arrival=True)
    return rollups.reading_lateness(cleaning.clean_readings(raw, keep=("ingested_at",)))


def alert_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Farms with alerts and counts of all, critical and warning alerts."""
    return rollups.alert_kpis(_alerts(spark, tables_dir))


def overall_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average soil moisture and temperature over all farm-days."""
    return rollups.overall_averages(_daily(spark, tables_dir))


def most_affected_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The region with the most alerts."""
    return rollups.most_affected_region(_alerts(spark, tables_dir))


def alerts_by_region_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts and affected farms per region and severity."""
    return rollups.alerts_by_region_severity(_alerts(spark, tables_dir))


def severity_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert count and percentage share per severity."""
    return rollups.severity_distribution(_alerts(spark, tables_dir))


def dashboard_data(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The four dashboard panels as one long table, written as a table."""
    partials = daily.reading_partials(_clean_readings(spark, tables_dir))
    metrics = daily.daily_from_partials(partials, _clean_farms(spark, tables_dir))
    soil = daily.daily_soil_moisture(metrics)
    alerts = streaks.low_moisture_alerts(soil, DEFAULT_RULES)
    panels = rollups.dashboard_data(
        rollups.moisture_by_region(soil),
        rollups.temperature_trend(daily.daily_temperature(metrics)),
        rollups.severity_distribution(alerts),
        rollups.first_ten_farms(rollups.readings_per_farm_from_partials(partials)),
    )
    return _written(panels, output_dir, "dashboard_data")


# Farm history, open alerts and forecasts ---------------------------------------

def farm_attribute_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each farm's registered attributes, with the time it was valid."""
    return history.farm_attribute_history(tables.load_farms(spark, tables_dir), tables.load_landing_files(spark, tables_dir))


def readings_with_farm_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean readings with the farm attributes that were valid at their time."""
    return history.readings_with_history(
        _clean_readings(spark, tables_dir),
        farm_attribute_history(spark, tables_dir),
        history.task_shares(tables.load_readings(spark, tables_dir)),
    )


def _stored_soil(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily soil table, written once for jobs that read it several times."""
    return _written(_soil(spark, tables_dir), None, "daily_soil")


def alert_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts not yet seen to end, numbered from the worst."""
    soil = _stored_soil(spark, tables_dir)
    found = worklist.open_alerts(
        streaks.low_moisture_alerts(soil), soil, cleaning.dedup_farms(tables.load_farms(spark, tables_dir))
    )
    parts = shuffle_parts(spark)
    parted = _written(worklist.range_parts(found, worklist.WORST_FIRST, parts), None, "open_alerts")
    return worklist.number_rows(parted, worklist.WORST_FIRST, "priority").select(*worklist.WORKLIST_COLUMNS)


def regional_dry_land(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region and day, farms and hectares in a dry spell against those reporting."""
    soil = _stored_soil(spark, tables_dir)
    farms = cleaning.dedup_farms(tables.load_farms(spark, tables_dir))
    return worklist.regional_dry_land(streaks.low_moisture_alerts(soil), soil, farms)


def moisture_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Soil moisture forecast for tomorrow and, for comparison, for each of the last 30 days."""
    return forecast.moisture_forecast(_stored_soil(spark, tables_dir))


# Monitoring of what arrives ------------------------------------------------------

def quality_by_arrival_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day, lines that were duplicate, invalid, left out of the daily tables, usable or late."""
    return quality.quality_by_arrival_day(tables.load_readings(spark, tables_dir, keep_arrival=True), _clean_farms(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Profiles of all input columns: the readings' by month of arrival and overall, from stored daily profiles.

    The daily profiles are written to output_dir, or to a new folder below the
    checkpoint folder.
    """
    readings = tables.load_readings(spark, tables_dir, keep_arrival=True).withColumn("arrival_date", F.to_date("ingested_at"))
    number = ("reading_value", parsed_number(F.col("reading_value")))
    per_day = _written(profile.column_sketches(readings, READING_COLUMNS, number, by=("arrival_date",)), output_dir, "daily_profiles")
    month = F.date_format("arrival_date", "yyyy-MM").alias("span")
    by_month = profile.merged_profiles(per_day.select("*", month), by=("span",))
    area = ("area_hectares", F.col("area_hectares").cast("double"))
    farms = profile.column_sketches(tables.load_farms(spark, tables_dir), FARM_COLUMNS, area)
    every = F.lit("all")
    return (
        profile.described(by_month, READINGS_SOURCE_NAME, F.col("span"))
        .union(profile.described(profile.merged_profiles(per_day), READINGS_SOURCE_NAME, every))
        .union(profile.described(farms, FARMS_SOURCE_NAME, every))
        .where("lines > 0")
    )


def conversion_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """How many cells cleaning converts or repairs, counted while the clean readings are written.

    clean_readings and conversion_report are written below output_dir (or a new
    folder below the checkpoint folder).
    """
    root = output_dir or fresh_state_dir(spark, "conversion_report")
    recoded = F.coalesce(F.col("sensor_type").isin(*SENSOR_TYPE_RECODE), F.lit(False))
    kept = cleaning.typed_readings(tables.load_readings(spark, tables_dir).withColumn("was_recoded", recoded))
    seen = Observation("conversions")
    observed = kept.observe(seen, *quality.conversion_counts(quality.reading_conversions()))
    sinks.write_table(observed.where(cleaning.is_valid_reading()).select(*READING_COLUMNS), f"{root}/clean_readings")
    farms = cleaning.dedup_farms(tables.load_farms(spark, tables_dir))
    starts = farms.agg(*quality.conversion_counts(quality.farm_conversions())).first().asDict()
    rows = [(*name.split(":"), cells) for name, cells in {**seen.get, **starts}.items()]
    report = spark.createDataFrame(rows, "column_name string, conversion string, cells bigint")
    return _written(report, f"{root}/conversion_report", "conversion_report")


# Landing files -----------------------------------------------------------------

def landing_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed reading file: lines, distinct ids and whether its header is usable."""
    return landing.landing_file_profile(
        tables.load_landing_files(spark, tables_dir), tables.load_readings(spark, tables_dir)
    )


def validated_landing_load(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean readings from files whose header names every reading column.

    The lines of unusable or unlisted files are written to a quarantine
    table with their file name, and each unusable file to a report with its
    missing columns, below output_dir (or a new folder below the checkpoint
    folder).
    """
    load = landing.validated_landing_load(
        tables.load_landing_files(spark, tables_dir), tables.load_readings(spark, tables_dir)
    )
    root = output_dir or fresh_state_dir(spark, "validated_landing_load")
    sinks.write_table(load.quarantine, f"{root}/quarantined_lines")
    sinks.write_table(load.invalid_files, f"{root}/invalid_files")
    return load.clean


# Whole run ---------------------------------------------------------------------

def run_summary(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The run's summary figures as section, metric and text value, written as a table."""
    raw = _raw(spark, tables_dir)
    metrics = _daily(spark, tables_dir)
    alerts = streaks.low_moisture_alerts(daily.daily_soil_moisture(metrics), DEFAULT_RULES)
    summary = quality.run_summary(
        quality.source_profile(raw.farms, raw.readings),
        quality.quality_report(raw.farms, raw.readings),
        rollups.alert_kpis(alerts),
        rollups.most_affected_region(alerts),
        rollups.overall_averages(metrics),
    )
    return _written(summary, output_dir, "run_summary")


def full_run(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Whole batch run writing every output; returns the alerts.

    Outputs go to output_dir, or to a new folder below the session's
    checkpoint folder when none is given.
    """
    target = output_dir or fresh_state_dir(spark, "full_run")
    return run_pipeline(_raw(spark, tables_dir), target, rules)


def run_from_csv(
    spark: SparkSession, farms: str, readings: str, output_dir: str, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Whole batch run from landed CSV files (files or folders); returns the alerts."""
    return run_pipeline(RawInputs.load_csv(spark, farms, readings), output_dir, rules)


def load_damaged_csv(spark: SparkSession, readings: str, output_dir: str | None = None) -> DataFrame:
    """Reading lines from CSV files (or a folder) with broken lines, which go to a quarantine instead of failing the load.

    The readable lines are written as readings, the others as quarantine, below
    output_dir or a new folder below the checkpoint folder; both are returned.
    """
    root = output_dir or fresh_state_dir(spark, "load_damaged_csv")
    lines = _written(read_damaged_readings_csv(spark, readings), f"{root}/lines", "lines")
    readable = _written(lines.where("reason is null"), f"{root}/readings", "readings")
    return readable.union(_written(lines.where("reason is not null"), f"{root}/quarantine", "quarantine"))


# Incremental and streaming ------------------------------------------------------

# Landed files applied per batch by the incremental refresh, unless so many wait that this takes more batches than BACKLOG_BATCHES.
FILES_PER_BATCH = 8
BACKLOG_BATCHES = 4
# Arrival dates that withdraw_arrivals takes back: the first week of July 2023.
FAULTY_ARRIVALS = tuple(date(2023, 7, day) for day in range(1, 8))


def _incremental_state(
    spark: SparkSession, tables_dir: str, state_dir: str | None, purpose: str, order,
    maintain_daily: bool = True, maintain_alerts: bool = False,
) -> IncrementalTables:
    return IncrementalTables(
        spark=spark,
        root=state_dir or fresh_state_dir(spark, purpose),
        farms=_clean_farms(spark, tables_dir) if maintain_daily else None,
        order=order,
        maintain_alerts=maintain_alerts,
    )


def incremental_daily_refresh(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Daily metrics maintained by applying landed files batch by batch.

    state_dir names a folder on shared storage that keeps the state between
    calls: a later call applies only the files that are new. Without it every
    call starts afresh. The same holds for the streaming jobs.
    """
    state = _incremental_state(
        spark, tables_dir, state_dir, "incremental_daily", ("landed_at", "src_file", "src_line")
    )
    refresh_daily_from_landing(
        state,
        tables.load_landing_files(spark, tables_dir),
        tables.load_readings(spark, tables_dir),
        FILES_PER_BATCH,
        backlog_batches=BACKLOG_BATCHES,
    )
    return state.daily_metrics()


def _caught_up(state: StreamState, tables_dir: str, after_batch=lambda: None) -> StreamState:
    table = tables.table_path(tables_dir, "sensor_readings")
    if tables.is_directory(state.spark, table):
        lines = reading_stream(state.spark, table)
    else:
        lines = reading_stream(state.spark, tables_dir, "sensor_readings.parquet")
    run_until_caught_up(state, lines, f"{state.root}/stream_checkpoint", after_batch)
    return state


def streaming_reading_dedup(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Clean readings appended once each as reading lines stream in."""
    state = _incremental_state(spark, tables_dir, state_dir, "streaming_dedup", ARRIVAL_ORDER, maintain_daily=False)
    return _caught_up(state, tables_dir).clean_readings()


def streaming_daily_metrics(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Daily metrics maintained continuously as reading lines stream in."""
    state = _incremental_state(spark, tables_dir, state_dir, "streaming_daily", ARRIVAL_ORDER)
    return _caught_up(state, tables_dir).daily_metrics()


def streaming_low_moisture_alerts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Low moisture alerts maintained continuously as reading lines stream in."""
    state = _incremental_state(spark, tables_dir, state_dir, "streaming_alerts", ARRIVAL_ORDER, maintain_alerts=True)
    return _caught_up(state, tables_dir).alerts()


def late_alert_revisions(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, input_ended: bool = True
) -> DataFrame:
    """How each week of arriving lines added, extended, split, shortened, regraded or withdrew alerts.

    With a state_dir that later calls go on from, input_ended False leaves the
    last week open until a line of a later one has arrived.
    """
    state = _incremental_state(spark, tables_dir, state_dir, "alert_revisions", ARRIVAL_ORDER)
    log = AlertRevisionLog(state)
    _caught_up(state, tables_dir, log.update)
    log.update(input_ended)
    return log.revisions()


def sensor_outages(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Registered farms that sent nothing for over three days, from the stream of reading lines."""
    watch = SilenceWatch(spark, state_dir or fresh_state_dir(spark, "sensor_outages"))
    return _caught_up(watch, tables_dir).silences(cleaning.dedup_farms(tables.load_farms(spark, tables_dir)))


def withdraw_arrivals(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, dates: Iterable[date] = FAULTY_ARRIVALS
) -> DataFrame:
    """Daily metrics after the lines that arrived on some dates were taken back from them.

    A later call with the same state_dir takes back further dates from the same tables.
    """
    state = WithdrawableDaily(
        spark, state_dir or fresh_state_dir(spark, "withdraw_arrivals"),
        tables.load_readings(spark, tables_dir, keep_arrival=True), _clean_farms(spark, tables_dir),
    )
    state.withdraw(dates)
    return state.daily_metrics()


# Approximate profiles and learned anomalies ----------------------------------

def approx_distinct_alert_farms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated farms with alerts and farms reporting clean readings."""
    return approx.approx_distinct_farms(_alerts(spark, tables_dir), _clean_readings(spark, tables_dir))


def approx_top_farms_by_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten farms sending the most clean readings, with their counts."""
    return approx.approx_top_farms(readings_per_farm(spark, tables_dir))


def approx_reading_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of clean values per sensor type."""
    return approx.approx_reading_quantiles(_clean_readings(spark, tables_dir))


def learned_moisture_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Soil farm-days far from the farm's learned robust baseline."""
    return anomalies.learned_moisture_anomalies(_soil(spark, tables_dir))
