"""Forecasts, the worklist of open alerts, and dry land by region."""

import datetime
import random
import statistics

import pytest
from pyspark.sql import functions as F

from fixtures import write_tables
from terrapulse import jobs
from terrapulse.operators.forecast import moisture_forecast
from terrapulse.operators.worklist import number_rows, range_parts

SOIL = "farm_id string, date date, reading_value_mean double"
DAY0 = datetime.date(2023, 5, 1)


def _days(spark, rows):
    return spark.createDataFrame([(f, DAY0 + datetime.timedelta(d), float(v)) for f, d, v in rows], SOIL)


@pytest.fixture(scope="module")
def walks():
    """Made-up moisture of 12 farms over 60 days: a slow walk with noise on top."""
    rng, rows = random.Random(5), []
    for farm in range(12):
        level = rng.uniform(30, 60)
        for day in range(60):
            level += rng.gauss(0, 0.5)
            rows.append((f"F{farm}", day, level + rng.gauss(0, 2)))
    return rows


def _forecasts(df):
    return {(r.farm_id, (r.date - DAY0).days): (r.actual, r.forecast) for r in df.collect()}


def test_forecast_beats_repeating_the_last_day(spark, walks):
    found = _forecasts(moisture_forecast(_days(spark, walks)))
    assert len(found) == 12 * 31 and sum(a is None for a, _ in found.values()) == 12
    actual = {(f, d): v for f, d, v in walks}
    errors = [(abs(a - p), abs(a - actual[f, d - 1])) for (f, d), (a, p) in found.items() if a is not None]
    assert statistics.median(e for e, _ in errors) < 0.95 * statistics.median(n for _, n in errors)


def test_later_days_change_no_forecast(spark, walks):
    before = _forecasts(moisture_forecast(_days(spark, walks)))
    changed = [(f, d, v if d < 50 else 7 * d % 90) for f, d, v in walks]
    after = _forecasts(moisture_forecast(_days(spark, changed)))
    for key, (_, forecast) in before.items():
        assert key[1] > 50 or after[key][1] == pytest.approx(forecast, abs=1e-9)


def test_forecast_of_few_and_odd_days(spark):
    assert moisture_forecast(_days(spark, [])).count() == 0
    assert _forecasts(moisture_forecast(_days(spark, [("A", 0, 40)]))) == {("A", 0): (40.0, 50.0), ("A", 1): (None, 40.0)}
    # A farm that starts later is forecast as the others so far; a glitch stays in actual only.
    found = _forecasts(moisture_forecast(_days(spark, [("A", 0, 40), ("A", 1, -999), ("B", 1, 60), ("A", 2, 40)])))
    assert found["B", 1] == (60.0, 40.0) and found["A", 1] == (-999.0, 40.0) and found["A", 2][1] >= 0
    # A farm whose last day is too long ago gets none for tomorrow.
    assert ("A", 41) not in _forecasts(moisture_forecast(_days(spark, [("A", 0, 40), ("B", 40, 60)])))


def test_numbers_have_no_gaps_and_no_single_task(spark, scratch):
    rows = spark.range(5000).select((F.col("id") % 7).alias("grade"), (F.col("id") * 7919 % 5003).alias("key"))
    path = f"{scratch}/parted"
    range_parts(rows, ("grade", "key"), 9).write.parquet(path)
    found = number_rows(spark.read.parquet(path), ("grade", "key"), "place")
    got = [(r.grade, r.key) for r in found.orderBy("place").collect()]
    assert got == sorted(got) and [r.place for r in found.orderBy("place").collect()] == list(range(1, 5001))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "SinglePartition" not in plan


# Made-up farms: A's alert is worse, B's has ended, C stopped reporting while dry, D's dry spell is short.
FARMS = [(f, "North", "Oats", area, "Owner", "2020-01-01") for f, area in (("A", 10), ("B", 20), ("C", None), ("D", 40))]
READINGS = [(f"{f}{d}", f, "SoilMoisture", str(v), f"{d}/07/2023 08:00") for f, d, v in [
    *(("A", d, 12) for d in (3, 4, 5)), *(("B", d, 12) for d in (1, 2, 3)), ("B", 4, 50), *(("C", d, 25) for d in (1, 2, 3)), ("D", 1, 50), ("D", 4, 9), ("D", 5, 9)]]


@pytest.fixture(scope="module")
def farm_tables(spark, scratch):
    return write_tables(spark, f"{scratch}/outlook", FARMS, READINGS)


def test_worklist(spark, farm_tables):
    rows = sorted((r.priority, r.farm_id, r.severity, r.area_hectares, r.end_date.day) for r in jobs.alert_worklist(spark, farm_tables).collect())
    assert rows == [(1, "A", "CRITICAL", 10, 5), (2, "C", "WARNING", None, 3)]


def test_dry_land(spark, farm_tables):
    rows = {r.date.day: tuple(r)[2:] for r in jobs.regional_dry_land(spark, farm_tables).collect()}
    assert rows == {1: (3, 2, 1, 60, 20), 2: (2, 2, 1, 20, 20), 3: (3, 3, 2, 30, 30), 4: (3, 1, 1, 70, 10), 5: (2, 1, 1, 50, 10)}
