"""Incremental and streaming maintenance equal the batch tables, across stops."""

import os
import uuid

import pyspark.sql.functions as F
from pyspark.sql import Window

from compare import diff, duckdb_rows, spark_rows
from terrapulse import jobs_sql
from terrapulse.operators import cleaning
from terrapulse.plans.incremental import IncrementalTables, refresh_daily_from_landing
from terrapulse.sources import tables
from terrapulse.streaming.readings import ARRIVAL_ORDER, reading_stream, run_until_caught_up


def _state(spark, folder, root, order):
    return IncrementalTables(
        spark=spark, root=root, farms=cleaning.clean_farms(tables.load_farms(spark, folder)), order=order
    )


def test_refresh_resumes_after_stop(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    root = f"{scratch}/incremental/{uuid.uuid4().hex}"
    order = ("landed_at", "src_file", "src_line")
    landing = tables.load_landing_files(spark, folder)
    lines = tables.load_readings(spark, folder)
    first = refresh_daily_from_landing(_state(spark, folder, root, order), landing, lines, 1, max_batches=1)
    assert first.last_batch() == 0
    resumed = refresh_daily_from_landing(_state(spark, folder, root, order), landing, lines, 1)
    assert resumed.last_batch() == landing.where("dataset = 'sensor_readings'").count() - 1
    # Applying a committed batch again changes nothing.
    assert resumed.apply(0, lines.limit(0).join(landing.select(F.col("file_name").alias("src_file"),
                                                                 "landed_at"), "src_file")) is False
    expected = duckdb_rows(folder, jobs_sql.INCREMENTAL_DAILY_REFRESH_SQL)
    assert diff(spark_rows(resumed.daily_metrics()), expected) is None


def _land(parts, k, run, incoming):
    """Writes arrival part k as one Parquet file into the incoming folder."""
    staging = f"{run}/staging{k}"
    parts.where(F.col("_part") == k).drop("_part").coalesce(1).write.parquet(staging)
    name = [p for p in os.listdir(staging) if p.endswith(".parquet")][0]
    os.rename(f"{staging}/{name}", f"{incoming}/part{k}.parquet")


def test_stream_in_several_micro_batches_with_restart(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    run = f"{scratch}/stream/{uuid.uuid4().hex}"
    incoming = f"{run}/incoming"
    os.makedirs(incoming)
    raw = spark.read.parquet(tables.table_path(folder, "sensor_readings"))
    parts = raw.withColumn("_part", F.ntile(4).over(Window.orderBy(*ARRIVAL_ORDER)))
    checkpoint = f"{run}/checkpoint"

    for k in (1, 2):
        _land(parts, k, run, incoming)
    state = _state(spark, folder, f"{run}/state", ARRIVAL_ORDER)
    run_until_caught_up(state, reading_stream(spark, incoming, max_files_per_trigger=1), checkpoint)
    assert state.last_batch() == 1

    for k in (3, 4):
        _land(parts, k, run, incoming)
    restarted = _state(spark, folder, f"{run}/state", ARRIVAL_ORDER)
    run_until_caught_up(restarted, reading_stream(spark, incoming, max_files_per_trigger=1), checkpoint)
    assert restarted.last_batch() == 3

    assert diff(spark_rows(restarted.daily_metrics()),
                duckdb_rows(folder, jobs_sql.STREAMING_DAILY_METRICS_SQL)) is None
    assert diff(spark_rows(restarted.alerts()),
                duckdb_rows(folder, jobs_sql.STREAMING_LOW_MOISTURE_ALERTS_SQL)) is None
    assert diff(spark_rows(restarted.clean_readings()),
                duckdb_rows(folder, jobs_sql.STREAMING_READING_DEDUP_SQL)) is None


class _StopsBeforeCommit(IncrementalTables):
    """Fails the first commit, as if the job were stopped right before it."""

    stopped = False

    def _commit(self, batch_id, attempt, files):
        if not type(self).stopped:
            type(self).stopped = True
            raise RuntimeError("stopped before commit")
        super()._commit(batch_id, attempt, files)


def test_attempt_stopped_before_commit_is_redone(spark, data_root, scratch):
    import pytest

    folder = f"{data_root}/sf0.001"
    root = f"{scratch}/stopped/{uuid.uuid4().hex}"
    order = ("landed_at", "src_file", "src_line")
    landing = tables.load_landing_files(spark, folder)
    lines = tables.load_readings(spark, folder)
    farms = cleaning.clean_farms(tables.load_farms(spark, folder))
    first = _StopsBeforeCommit(spark=spark, root=root, farms=farms, order=order)
    with pytest.raises(RuntimeError):
        refresh_daily_from_landing(first, landing, lines, 1)
    assert first.last_batch() == -1
    # The stopped attempt left readings and daily rows behind; the restart
    # ignores its readings and recomputes the dates it touched.
    restarted = _state(spark, folder, root, order)
    refresh_daily_from_landing(restarted, landing, lines, 1)
    expected = duckdb_rows(folder, jobs_sql.INCREMENTAL_DAILY_REFRESH_SQL)
    assert diff(spark_rows(restarted.daily_metrics()), expected) is None
    assert restarted.clean_readings().count() == len(duckdb_rows(folder, jobs_sql.CLEAN_READINGS_SQL)[1])


def test_later_files_and_other_batch_sizes_lose_nothing(spark, scratch):
    """Files are told by name: one that lands late with an early time, and a new batch size, are applied once."""
    names = ["a.csv", "b.csv", "c.csv", "d.csv", "early.csv", "e.csv"]
    times = ["2023-06-02", "2023-06-03", "2023-06-04", "2023-06-05", "2023-06-01", "2023-06-06"]
    landing = spark.createDataFrame(list(zip(names, times)), "file_name string, t string").selectExpr(
        "file_name", "'sensor_readings' AS dataset", "CAST(t AS TIMESTAMP_NTZ) AS landed_at"
    )
    lines = spark.createDataFrame(
        [(f"R-{n}", "F1", "SoilMoisture", "20", "01/06/2023 08:00", n, 2) for n in names],
        "reading_id string, farm_id string, sensor_type string, reading_value string, reading_ts string, "
        "src_file string, src_line long",
    )
    root = f"{scratch}/late/{uuid.uuid4().hex}"
    applied = []
    for known, size in ((3, 2), (4, 2), (5, 2), (6, 5), (6, 1)):
        state = IncrementalTables(spark=spark, root=root, farms=None, order=("landed_at", "src_file", "src_line"))
        refresh_daily_from_landing(state, landing.where(F.col("file_name").isin(names[:known])), lines, size)
        applied.append(sorted(r.file_name for r in state.done_files().collect()))
    assert applied == [sorted(names[:n]) for n in (3, 4, 5, 6, 6)]
    assert sorted(r.reading_id for r in state.clean_readings().collect()) == sorted(f"R-{n}" for n in names)


def test_batches_without_rows_alerts_or_known_farms(spark, scratch):
    """Made-up lines: a first batch of empty files, then readings of unknown farms only, then some without an alert."""
    farms = spark.createDataFrame([("A", "North", "Oats")], "farm_id string, region string, crop_type string")
    schema = "reading_id string, farm_id string, sensor_type string, reading_value string, reading_ts string, at timestamp_ntz"
    root = f"{scratch}/sparse/{uuid.uuid4().hex}"
    state = IncrementalTables(spark=spark, root=root, farms=farms, order=("at",))
    counts = []
    for k, rows in enumerate([[], [("1", "Z")], [("2", "A")], []]):
        lines = spark.createDataFrame([(*r, "SoilMoisture", "20", "01/07/2023 08:00", None) for r in rows], schema)
        assert state.apply(k, lines)
        counts.append((state.clean_readings().count(), state.daily_metrics().count(), state.alerts().count()))
    assert counts == [(0, 0, 0), (1, 0, 0), (2, 1, 0), (2, 1, 0)]
