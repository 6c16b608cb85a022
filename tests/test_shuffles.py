"""What jobs hold in memory or move between tasks as tables grow, told from their plans, on made-up lines."""

import uuid

import pyspark.sql.functions as F
import pytest

from terrapulse import jobs
from terrapulse.operators import cleaning, daily, landing
from terrapulse.plans.incremental import IncrementalTables, refresh_daily_from_landing

LINES = ("reading_id string, farm_id string, sensor_type string, reading_value string, reading_ts string, "
         "src_file string, src_line long")


def _line(reading_id, file, line, value="20"):
    return (reading_id, "F1", "SoilMoisture", value, "01/06/2023 08:00", file, line)


@pytest.fixture
def lines(spark):
    rows = [
        _line("R1", "b", 2), _line("R1", "a", 3), _line("R1", "a", 3), _line("R2", "a", 4, "bad"),
        _line(None, "b", 3), _line(None, "a", 5), _line(None, "a", 5), _line(None, "c", 2),
    ]
    return spark.createDataFrame(rows, LINES)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _before_shuffle(df, key):
    """The steps of the tasks that read the table and deal its rows out by key."""
    below = _plan(df).split(f"Exchange hashpartitioning({key}", 1)[1].split("\n", 1)[1]
    return below.split("Scan", 1)[0]


def test_first_copies_are_not_sorted_by_the_tasks_that_read(lines):
    kept = cleaning.dedup_readings(lines)
    assert "Sort" not in _before_shuffle(kept, "reading_id")
    found = sorted((r.reading_id or "", r.src_file, r.src_line) for r in kept.collect())
    assert found == [("", "a", 5), ("R1", "a", 3), ("R2", "a", 4)]


def test_rejected_lines_are_shuffled_once(lines):
    rejected = cleaning.rejected_readings(lines)
    assert "Join" not in _plan(rejected).replace("BroadcastNestedLoopJoin", "")
    assert _plan(rejected).count("Exchange hashpartitioning(reading_id") == 1
    found = sorted((r.reading_id or "", r.src_file, r.src_line, r.reason) for r in rejected.collect())
    assert found == [
        ("", "a", 5, "duplicate"), ("", "b", 3, "duplicate"), ("", "c", 2, "duplicate"),
        ("R1", "a", 3, "duplicate"), ("R1", "b", 2, "duplicate"), ("R2", "a", 4, "invalid_value"),
    ]


def test_daily_sums_are_not_built_by_the_tasks_that_read(spark):
    clean = spark.createDataFrame([], "farm_id string, sensor_type string, reading_value double, reading_ts timestamp_ntz")
    assert "Aggregate" not in _before_shuffle(daily.reading_partials(clean), "farm_id")


def test_daily_sums_are_built_in_all_shuffle_partitions(spark):
    """Partitions merged by bytes would hold too many sums, as readings pack tightly."""
    clean = spark.createDataFrame([], "farm_id string, sensor_type string, reading_value double, reading_ts timestamp_ntz")
    dealt = _plan(daily.reading_partials(clean)).split("Exchange hashpartitioning(farm_id", 1)[1].split("\n", 1)[0]
    assert f", {spark.conf.get('spark.sql.shuffle.partitions')}), REPARTITION_BY_NUM" in dealt


def test_file_profile_counts_ids_after_dealing_them_out(spark, lines):
    files = spark.createDataFrame(
        [("a", "sensor_readings", None, ["reading_id"])], "file_name string, dataset string, landed_at timestamp_ntz, header array<string>"
    )
    profile = landing.landing_file_profile(files, lines)
    assert "Aggregate" not in _before_shuffle(profile, "file_name#" if "hashpartitioning(file_name#" in _plan(profile) else "")
    assert [(r.lines, r.reading_ids) for r in profile.collect()] == [(5, 2)]


def test_a_backlog_is_applied_in_few_batches(spark, lines, scratch):
    names = [f"f{k}" for k in range(9)]
    files = spark.createDataFrame([(n, "sensor_readings") for n in names], "file_name string, dataset string")
    files = files.withColumn("landed_at", F.lit("2023-06-01").cast("timestamp_ntz"))
    rows = spark.createDataFrame([_line(f"R-{n}", n, 2) for n in names], LINES)
    state = IncrementalTables(spark=spark, root=f"{scratch}/backlog/{uuid.uuid4().hex}", farms=None, order=("landed_at", "src_file", "src_line"))
    refresh_daily_from_landing(state, files, rows, 1, backlog_batches=3)
    assert state.last_batch() == 2
    assert sorted(r.reading_id for r in state.clean_readings().collect()) == [f"R-{n}" for n in names]


def test_transform_outputs_share_one_cleaning(spark, data_root, scratch):
    bundle = jobs.transform_bundle(spark, f"{data_root}/sf0.001", f"{scratch}/bundle/{uuid.uuid4().hex}")
    assert not [f for f in bundle.inputFiles() if "sensor_readings" in f]
