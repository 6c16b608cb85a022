"""Cells and headers that must not fail a job, or hide a fault."""

import datetime

from pyspark.sql import functions as F

from terrapulse.functions.parsing import parse_reading_ts
from terrapulse.operators.cleaning import farm_quality_overview
from terrapulse.operators.landing import reading_file_checks


def test_digits_of_other_scripts_are_no_time(spark):
    texts = ["01/06/2023 08:00", "٠١/٠٦/٢٠٢٣ ٠٨:٠٠", "０１/06/2023 08:00", "01/06/2023 ０8:00"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_reading_ts(F.col("t"))).collect()
    assert [r[0] for r in rows] == [datetime.datetime(2023, 6, 1, 8, 0), None, None, None]


def test_header_checks(spark):
    full = ["reading_id", "farm_id", "sensor_type", "reading_value", "reading_ts"]
    headers = {"ok": full[::-1], "more": [*full, "battery_pct"], "less": full[:4], "case": [*full[:3], "Reading_Value", "reading_ts"],
               "null": [None, *full[:3], "reading_ts"]}
    files = spark.createDataFrame([(k, "sensor_readings", None, h) for k, h in headers.items()],
                                  "file_name string, dataset string, landed_at timestamp_ntz, header array<string>")
    got = {r.file_name: (r.header_ok, r.missing_columns) for r in reading_file_checks(files).collect()}
    assert got == {"ok": (True, []), "more": (True, []), "less": (False, ["reading_ts"]),
                   "case": (False, ["reading_value"]), "null": (False, ["reading_value"])}


def test_farm_quality_overview(spark):
    lines = [
        ("F1", "North", "Wheat", "2020-01-01", 2), ("F1", "South", "Wheat", "31/12/2020", 3), ("F1", "South", "Oats", "x", 4),
        ("F2", "North", None, "2020-02-30", 5), ("F3", None, "Oats", None, 6), ("F3", None, "Oats", None, 6),
        (None, "North", "Oats", "bad", 7), (None, "North", "Oats", "bad", 7),
    ]
    farms = spark.createDataFrame(lines, "farm_id string, region string, crop_type string, start_date string, src_line long")
    got = {tuple(r) for r in farm_quality_overview(farms.withColumn("src_file", F.lit("a"))).collect()}
    assert got == {("North", 3, 2, 1), (None, 1, 0, 1)}
