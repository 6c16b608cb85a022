"""Checks of landed reading files against their header manifest.

The manifest (landing_files) has one row per landed file with the column
names of its header line. A reading file is usable only when its header
names all five reading columns; the lines of other files, and of files
missing from the manifest, are quarantined whole before deduplication.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapulse.config import READING_COLUMNS
from terrapulse.operators.cleaning import clean_readings
from terrapulse.session import shuffle_parts

READINGS_DATASET = "sensor_readings"


def _missing_columns(header: F.Column, required=READING_COLUMNS) -> F.Column:
    """Required names absent from a header array, in the required order."""
    return F.filter(
        F.array(*[F.lit(c) for c in required]), lambda name: ~F.coalesce(F.array_contains(header, name), F.lit(False))
    )


def reading_file_checks(landing_files: DataFrame) -> DataFrame:
    """Per landed reading file: its missing columns and whether the header is usable."""
    return landing_files.where(F.col("dataset") == READINGS_DATASET).select(
        "file_name",
        "landed_at",
        _missing_columns(F.col("header")).alias("missing_columns"),
    ).withColumn("header_ok", F.size("missing_columns") == 0)


def landing_file_profile(landing_files: DataFrame, scanned_readings: DataFrame) -> DataFrame:
    """Per landed reading file: lines received, distinct reading ids and header check.

    Lines are counted per file before they meet the manifest, so the join sees
    one row per file. They are first dealt out by file and id, as hardly any id
    repeats within a file and no task has to remember those of all it reads.
    """
    parts = shuffle_parts(scanned_readings.sparkSession)
    ids = scanned_readings.select(F.col("src_file").alias("file_name"), "reading_id").repartition(parts, "file_name", "reading_id")
    per_file = ids.groupBy("file_name", "reading_id").agg(F.count("*").alias("lines")).groupBy("file_name").agg(
        F.sum("lines").alias("lines"), F.count("reading_id").alias("reading_ids")
    )
    checks = reading_file_checks(landing_files)
    return checks.join(per_file, "file_name", "left").select(
        "file_name",
        "landed_at",
        F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.col("reading_ids"), F.lit(0)).cast("long").alias("reading_ids"),
        "header_ok",
        "missing_columns",
    )


@dataclass(frozen=True)
class ValidatedLoad:
    """Clean readings from usable files, the quarantined lines and the bad files."""

    clean: DataFrame
    quarantine: DataFrame
    invalid_files: DataFrame


def validated_landing_load(landing_files: DataFrame, scanned_readings: DataFrame) -> ValidatedLoad:
    """Clean readings computed over the lines of files whose header is usable.

    Lines of files with an unusable header or absent from the manifest are
    quarantined with their file name and take no part in deduplication.
    """
    ok_files = reading_file_checks(landing_files).where("header_ok").select(
        F.col("file_name").alias("src_file")
    )
    valid_lines = scanned_readings.join(ok_files, "src_file", "left_semi")
    quarantine = scanned_readings.join(ok_files, "src_file", "left_anti")
    invalid = reading_file_checks(landing_files).where(~F.col("header_ok")).select(
        "file_name", "landed_at", "missing_columns"
    )
    return ValidatedLoad(clean_readings(valid_lines), quarantine, invalid)
