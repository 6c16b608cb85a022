"""Versions of farm attributes, and readings matched to the version of their time."""

import datetime

from pyspark.sql import functions as F

from fixtures import FARMS_SCHEMA
from terrapulse.operators.history import farm_attribute_history, readings_with_history, task_shares
from terrapulse.sources.tables import scan_farms

T = datetime.datetime

# Registry lines made up for the tests.
LINES = [
    ("A", "North", "Oats", 10, "Owner", "2020-01-01", "f1", 2),
    ("A", "North", "Peas", 10, "Owner", "2020-01-01", "f1", 3),   # second line of the same file
    ("A", "North", "Oats", 10, "Owner", "31/12/2020", "f2", 2),   # only the date differs
    ("A", "South", None, 10, "Owner", "2020-01-01", "f3", 2),
    ("A", "South", None, 10, "Owner", "2020-01-01", "f4", 2),     # a null equals a null
    ("A", "North", "Oats", 10, "Owner", "2020-01-01", "f5", 2),   # an earlier value returns
    ("B", "north", "Oats", 10, "Owner", "2020-01-01", "f2", 3),
    ("B", "North", "Oats", 10, "Owner", "2020-01-01", "f4", 3),
    ("C", "North", "Oats", 10, "Owner", "2020-01-01", "unlisted", 2),
    (None, "North", "Oats", 10, "Owner", "2020-01-01", "f1", 4),
]


def _history(spark):
    files = spark.createDataFrame([(f"f{k}", T(2023, k, 1)) for k in range(1, 6)], "file_name string, landed_at timestamp_ntz")
    return farm_attribute_history(scan_farms(spark.createDataFrame(LINES, FARMS_SCHEMA)), files)


def test_versions(spark):
    rows = sorted(tuple(r) for r in _history(spark).drop("area_hectares", "owner_name").collect())
    assert rows == [
        ("A", T(2023, 1, 1), T(2023, 3, 1), "North", "Oats"),
        ("A", T(2023, 3, 1), T(2023, 5, 1), "South", None),
        ("A", T(2023, 5, 1), None, "North", "Oats"),
        ("B", T(2023, 2, 1), T(2023, 4, 1), "north", "Oats"),
        ("B", T(2023, 4, 1), None, "North", "Oats"),
    ]


def _readings(spark, rows):
    return spark.createDataFrame(rows, "reading_id string, farm_id string, reading_ts timestamp_ntz").selectExpr(
        "reading_id", "farm_id", "'SoilMoisture' AS sensor_type", "1.0D AS reading_value", "reading_ts")


def test_readings_take_the_version_of_their_time(spark):
    readings = _readings(spark, [
        ("before", "A", T(2022, 12, 31)), ("start", "A", T(2023, 1, 1)), ("last minute", "A", T(2023, 2, 28, 23, 59)),
        ("change", "A", T(2023, 3, 1)), ("now", "A", T(2024, 1, 1)), ("unknown", "Z", T(2023, 3, 1)), ("none", None, T(2023, 3, 1)),
    ])
    # However the readings are dealt out, the rows are the same.
    for shares in ([], [("A", 5), (None, 3), ("B", 2)]):
        dealt = spark.createDataFrame(shares, "farm_id string, parts int")
        rows = readings_with_history(readings, _history(spark), dealt).collect()
        assert {r.reading_id: (r.valid_from, r.region, r.crop_type) for r in rows} == {
            "before": (None, None, None), "start": (T(2023, 1, 1), "North", "Oats"), "last minute": (T(2023, 1, 1), "North", "Oats"),
            "change": (T(2023, 3, 1), "South", None), "now": (T(2023, 5, 1), "North", "Oats"),
            "unknown": (None, None, None), "none": (None, None, None),
        }
        assert len(rows) == 7


def test_hot_farms_are_dealt_over_tasks(spark):
    lines = spark.range(3000).select(F.when(F.col("id") < 1000, "A").when(F.col("id") < 2000, F.concat(F.lit("F"), "id")).alias("farm_id"))
    shares = {r.farm_id: r.parts for r in task_shares(lines, share=30).collect()}
    assert shares == {"A": 10, None: 10}
