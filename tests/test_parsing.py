"""Cell-level rules: null tokens, numbers, reading times, farm dates, rounding."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from terrapulse.functions import parsing, stats


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("y")).first().y


@pytest.mark.parametrize("text, want", [
    ("12.5", 12.5), (" 12.5\t", 12.5), ("+23.4", 23.4), (".5", 0.5), ("31.", 31.0),
    ("2.345e1", 23.45), ("-999", -999.0), ("1e21", 1e21),
    ("12,5", None), ("23.1%", None), ("ERR", None), ("1_000", None), ("0x1A", None),
    ("inf", None), ("NaN", None), ("Infinity", None), ("1e30", None), ("1d", None), ("", None),
])
def test_coerce_numeric(spark, text, want):
    assert _one(spark, parsing.coerce_numeric, text) == want


@pytest.mark.parametrize("text, want", [
    ("30/06/2023 08:00", dt.datetime(2023, 6, 30, 8, 0)),
    ("1/7/2023 6:5", dt.datetime(2023, 7, 1, 6, 5)),
    ("01/07/20023 08:00", dt.datetime(2023, 7, 1, 8, 0)),
    (" \t2/7/2023 8:05 ", dt.datetime(2023, 7, 2, 8, 5)),
    ("2/7/2023  8:05", dt.datetime(2023, 7, 2, 8, 5)),
    ("31/02/2023 08:00", None), ("2023-07-01 08:00", None), ("01/07/2023 08:00:00", None),
    ("01/07/2023", None), ("01/07/23 08:00", None), ("01/07/2023 24:00", None),
    ("01/07/20024 08:00", None), ("now", None), ("not a date", None), (None, None),
])
def test_parse_reading_ts(spark, text, want):
    assert _one(spark, parsing.parse_reading_ts, text) == want


def test_single_pattern_parse_equals_repair_then_strict_pattern(spark):
    texts = ["1/7/2023 6:5", " 01/07/20023 08:00 ", "1/7/2023  6:5", "1/ 7/2023 6:5",
             " 1/7/2023 6:5 ", "1/7/2023 6 :5", "11/12/2023 23:59"]
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    repaired = parsing.repair_reading_ts_text(F.col("x"))
    strict = F.when(repaired.rlike(parsing.READING_TS_PATTERN), F.lit(True)).otherwise(F.lit(False))
    rows = df.select(strict.alias("strict"), parsing.reading_ts_fields(F.col("x")).isNotNull().alias("one")).collect()
    assert all(r.strict == r.one for r in rows)


@pytest.mark.parametrize("text, want", [
    ("2020-01-01", dt.date(2020, 1, 1)), ("2021-02-30", None), ("31/12/2020", None),
    ("March 2018", None), ("2019/05/04", None), ("2020-1-1", None),
])
def test_iso_dates(spark, text, want):
    assert _one(spark, parsing.parse_iso_date, text) == want


@pytest.mark.parametrize("token", ["", "NA", "N/A", "null", "NULL", "NaN", "nan", "None", "#N/A", "<NA>", "-nan"])
def test_null_tokens(spark, token):
    assert _one(spark, parsing.null_tokens, token) is None


def test_tokens_match_exactly(spark):
    assert _one(spark, parsing.null_tokens, " NA") == " NA"
    assert _one(spark, parsing.null_tokens, "na") == "na"


@pytest.mark.parametrize("x, want", [(0.125, 0.12), (1.005, 1.0), (8.345, 8.35), (2.675, 2.68), (22.5, 22.5)])
def test_round2_half_even_in_double(spark, x, want):
    assert _one(spark, stats.round2, x, "double") == want


@pytest.mark.parametrize("part, whole, want", [(1, 8, 12.5), (1, 3, 33.3), (2, 3, 66.7), (1, 16, 6.2),
                                               (3, 16, 18.8), (1, 1, 100.0)])
def test_percent_one_decimal(spark, part, whole, want):
    df = spark.createDataFrame([(part, whole)], "p long, w long")
    assert df.select(stats.percent_one_decimal(F.col("p"), F.col("w")).alias("y")).first().y == want


def test_recode_is_whole_value(spark):
    out = [
        _one(spark, parsing.recode_sensor_type, t)
        for t in ("SoilM", "soilm", " SoilM", "SoilMoist", "SoilMoisture")
    ]
    assert out == ["SoilMoisture", "soilm", " SoilM", "SoilMoist", "SoilMoisture"]
