"""Cleaning of the farm registry and of sensor readings.

Farms: keep the first registry line per farm_id, then type the start date;
a malformed start date in a kept row fails the job. Readings, in this order:
keep the first line per reading_id (before any check, so a bad first copy
hides a good later one), recode the sensor label, parse value and time, and
drop rows whose value or time is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapulse.config import FARM_COLUMNS, READING_COLUMNS
from terrapulse.functions.parsing import (
    iso_date_is_valid,
    null_tokens,
    parse_iso_date,
    recode_sensor_type,
    with_coerced_value,
    with_parsed_reading_ts,
)
from terrapulse.operators.dedup import FILE_ORDER, duplicate_rows, first_per_key, with_copy_number


class InvalidFarmDateError(ValueError):
    """A kept farm registry row has a start date that is not an ISO date."""


INVALID_DATE_MESSAGE = "malformed start_date in a kept farm row"


def dedup_farms(scanned_farms: DataFrame) -> DataFrame:
    """First registry line per farm_id in file order; null ids are one group."""
    return first_per_key(scanned_farms, "farm_id")


def dedup_readings(scanned_readings: DataFrame, order=FILE_ORDER) -> DataFrame:
    """First line per reading_id by `order` (file order by default)."""
    return first_per_key(scanned_readings, "reading_id", order)


def _typed_farms(deduped: DataFrame) -> DataFrame:
    return deduped.withColumn("_date_ok", iso_date_is_valid(F.col("start_date"))).withColumn(
        "start_date", parse_iso_date(F.col("start_date"))
    )


def clean_farms(scanned_farms: DataFrame) -> DataFrame:
    """Deduplicated, typed farms; evaluating start_date fails on a bad kept date."""
    typed = _typed_farms(dedup_farms(scanned_farms))
    start = F.when(F.col("_date_ok"), F.col("start_date")).otherwise(
        F.raise_error(F.lit(INVALID_DATE_MESSAGE))
    )
    return typed.select(*[start.alias(c) if c == "start_date" else F.col(c) for c in FARM_COLUMNS])


def invalid_farm_dates(scanned_farms: DataFrame) -> DataFrame:
    """Kept farm rows whose non-null start date text is not a real ISO date."""
    deduped = dedup_farms(scanned_farms)
    return deduped.where(~iso_date_is_valid(F.col("start_date"))).select(
        "farm_id", "start_date", "src_file", "src_line"
    )


def check_farm_dates(scanned_farms: DataFrame) -> None:
    """Fail before any output is written when a kept farm row has a bad date."""
    bad = invalid_farm_dates(scanned_farms).limit(1).collect()
    if bad:
        row = bad[0]
        raise InvalidFarmDateError(
            f"{INVALID_DATE_MESSAGE}: farm_id={row.farm_id!r} start_date={row.start_date!r} "
            f"at {row.src_file}:{row.src_line}"
        )


def parse_readings(scanned_readings: DataFrame, keep_raw: bool = True) -> DataFrame:
    """Scanned readings with the sensor label recoded and value and time parsed.

    Parsing is a function of the row alone, so it may run before the
    deduplication; which copy of a reading is kept is still decided by file
    position only. keep_raw keeps
    the raw value and time text (for quarantine reports). Columns beyond the
    five reading columns (file position, arrival time) pass through.
    """
    extra = [c for c in scanned_readings.columns if c not in READING_COLUMNS]
    staged = scanned_readings.select(
        "reading_id",
        "farm_id",
        recode_sensor_type(F.col("sensor_type")).alias("sensor_type"),
        F.col("reading_value").alias("raw_value"),
        F.col("reading_ts").alias("raw_ts"),
        *extra,
    )
    staged = with_parsed_reading_ts(
        with_coerced_value(staged, "raw_value", "reading_value"), "raw_ts", "reading_ts"
    )
    raw = ["raw_value", "raw_ts"] if keep_raw else []
    return staged.select(*READING_COLUMNS, *raw, *extra)


def typed_readings(scanned_readings: DataFrame, order=FILE_ORDER, keep_raw: bool = True) -> DataFrame:
    """First copy of each reading by `order`, recoded and parsed, valid or not."""
    return first_per_key(parse_readings(scanned_readings, keep_raw), "reading_id", order)


def is_valid_reading() -> F.Column:
    return F.col("reading_value").isNotNull() & F.col("reading_ts").isNotNull()


def clean_readings(scanned_readings: DataFrame, order=FILE_ORDER, keep=()) -> DataFrame:
    """Typed clean readings: one row per surviving reading_id.

    keep names extra columns of the kept raw row to carry along (such as
    ingested_at).
    """
    needed = scanned_readings.select(*READING_COLUMNS, *dict.fromkeys((*order, *keep)))
    typed = typed_readings(needed, order, keep_raw=False)
    return typed.where(is_valid_reading()).select(*READING_COLUMNS, *keep)


def judged_readings(scanned_readings: DataFrame) -> DataFrame:
    """All reading lines, parsed, raw text kept, with `_copy`: 1 for the first copy of each reading id."""
    return with_copy_number(parse_readings(scanned_readings.select(*READING_COLUMNS, *FILE_ORDER)), "reading_id")


def rejected_from(judged: DataFrame) -> DataFrame:
    """The judged lines that cleaning removes, with the reason."""
    bad_value = F.col("reading_value").isNull()
    bad_ts = F.col("reading_ts").isNull()
    reason = (
        F.when(F.col("_copy") > 1, "duplicate")
        .when(bad_value & bad_ts, "invalid_value_and_timestamp")
        .when(bad_value, "invalid_value")
        .when(bad_ts, "invalid_timestamp")
    )
    return judged.select("reading_id", *FILE_ORDER, "raw_value", "raw_ts", reason.alias("reason")).where("reason is not null")


def rejected_readings(scanned_readings: DataFrame) -> DataFrame:
    """Every raw reading row that cleaning removes, with the reason.

    Duplicates are rows that are not first in file order for their
    reading_id; the kept rows that fail parsing are invalid_value,
    invalid_timestamp or invalid_value_and_timestamp.

    The copies of a reading are numbered where they meet, so every line is
    shuffled once.
    """
    return rejected_from(judged_readings(scanned_readings))


def dropped_farm_rows(scanned_farms: DataFrame) -> DataFrame:
    """Registry lines that deduplication drops, with the kept line of the same farm.

    same_as_kept tells whether the dropped line repeats the kept attributes
    exactly (nulls equal to nulls), so ignored updates stand out.
    """
    attrs = [c for c in FARM_COLUMNS if c != "farm_id"]
    kept = dedup_farms(scanned_farms).select(
        F.col("farm_id").alias("_kid"),
        *[F.col(c).alias(f"_k_{c}") for c in (*attrs, *FILE_ORDER)],
    )
    dropped = duplicate_rows(scanned_farms, "farm_id").drop("_kept")
    same = F.lit(True)
    for c in attrs:
        same = same & F.col(c).eqNullSafe(F.col(f"_k_{c}"))
    return dropped.join(kept, dropped["farm_id"].eqNullSafe(kept["_kid"]), "inner").select(
        "farm_id", "src_file", "src_line",
        F.col("_k_src_file").alias("kept_src_file"),
        F.col("_k_src_line").alias("kept_src_line"),
        same.alias("same_as_kept"),
    )


def farm_quality_overview(scanned_farms: DataFrame) -> DataFrame:
    """Per region of the kept lines: farms, farms with a bad start date on a dropped line, farms lacking region or crop.

    Regions are told apart exactly; null is one of them. Lines are reduced to
    one row per farm by a partial aggregation, and no bad date fails the job.
    """
    bad = ~iso_date_is_valid(F.col("start_date"))
    kept = F.min(F.struct(*FILE_ORDER, "region", "crop_type", bad.alias("bad")))
    farms = scanned_farms.groupBy("farm_id").agg(kept.alias("kept"), F.count_if(bad).alias("bad_lines"))
    dropped = F.col("bad_lines") > F.col("kept.bad").cast("long")
    return farms.groupBy("kept.region").agg(
        F.count("*").alias("farms_kept"),
        F.count_if(dropped).alias("farms_bad_dropped_date"),
        F.count_if(F.col("kept.region").isNull() | F.col("kept.crop_type").isNull()).alias("farms_missing_attributes"),
    )


def null_cells_removed(scanned_readings: DataFrame) -> DataFrame:
    """One row: null cells over the five reading columns in rows dropped as invalid."""
    typed = typed_readings(scanned_readings.select(*READING_COLUMNS, *FILE_ORDER), keep_raw=False)
    nulls = sum(F.col(c).isNull().cast("long") for c in READING_COLUMNS)
    return typed.agg(
        F.coalesce(F.sum(F.when(~is_valid_reading(), nulls)), F.lit(0)).cast("long")
        .alias("null_values_removed")
    )


def recode_sensor_type_table(raw_readings: DataFrame) -> DataFrame:
    """Per distinct raw sensor label: the cleaned label and the raw row count."""
    return raw_readings.groupBy(F.col("sensor_type").alias("raw_sensor_type")).agg(
        F.count(F.lit(1)).alias("row_count")
    ).select(
        "raw_sensor_type",
        recode_sensor_type(null_tokens(F.col("raw_sensor_type"))).alias("sensor_type"),
        "row_count",
    )


def coerce_numeric_table(raw_readings: DataFrame) -> DataFrame:
    """Per distinct raw value text: its parsed number and the raw row count."""
    counts = raw_readings.groupBy(F.col("reading_value").alias("raw_value")).agg(
        F.count(F.lit(1)).alias("row_count")
    ).withColumn("_text", null_tokens(F.col("raw_value")))
    return with_coerced_value(counts, "_text", "reading_value").select(
        "raw_value", "reading_value", "row_count"
    )


def parse_reading_ts_table(raw_readings: DataFrame) -> DataFrame:
    """Per distinct raw time text: its parsed local time and the raw row count."""
    counts = raw_readings.groupBy(F.col("reading_ts").alias("raw_ts")).agg(
        F.count(F.lit(1)).alias("row_count")
    ).withColumn("_text", null_tokens(F.col("raw_ts")))
    return with_parsed_reading_ts(counts, "_text", "reading_ts").select(
        "raw_ts", "reading_ts", "row_count"
    )


def farm_date_check(raw_farms: DataFrame) -> DataFrame:
    """Per distinct raw start date text: parsed date, validity and row count."""
    text = null_tokens(F.col("raw_start_date"))
    return raw_farms.groupBy(F.col("start_date").alias("raw_start_date")).agg(
        F.count(F.lit(1)).alias("row_count")
    ).select(
        "raw_start_date",
        parse_iso_date(text).alias("start_date"),
        iso_date_is_valid(text).alias("is_valid"),
        "row_count",
    )
