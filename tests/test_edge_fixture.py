"""Known results on the hand-built fixture."""

import datetime as dt

import pytest

from fixtures import write_tables
from terrapulse import jobs


@pytest.fixture(scope="module")
def edge(spark, scratch):
    return write_tables(spark, f"{scratch}/edge")


def test_alerts(spark, edge):
    rows = sorted(tuple(r) for r in jobs.low_moisture_alerts(spark, edge).collect())
    assert rows == [
        ("A", dt.date(2023, 6, 30), dt.date(2023, 7, 2), 3, 22.22, "North", "Wheat", "WARNING"),
        ("B", dt.date(2023, 7, 1), dt.date(2023, 7, 3), 3, 12.0, "South", "Oats", "CRITICAL"),
        ("D", dt.date(2023, 7, 1), dt.date(2023, 7, 3), 3, 20.0, "North", "Barley", "WARNING"),
    ]


def test_quality_counters(spark, edge):
    row = jobs.quality_report(spark, edge).collect()[0]
    assert (row.duplicates_removed_farms, row.duplicates_removed_sensors, row.null_values_removed) == (1, 2, 4)
    assert jobs.clean_readings(spark, edge).count() == 20


def test_daily_tables(spark, edge):
    daily = jobs.daily_metrics(spark, edge)
    counts = {r.sensor_type: r["count"] for r in daily.groupBy("sensor_type").count().collect()}
    assert counts == {"SoilMoisture": 13, "Temperature": 2, "Humidity": 1}
    a = daily.where("farm_id = 'A' AND date = DATE'2023-06-30'").collect()[0]
    assert (a.reading_value_mean, a.reading_value_min, a.reading_value_max,
            a.reading_value_std, a.reading_value_count) == (22.0, 20.0, 24.0, 2.83, 2)


def test_rollups(spark, edge):
    by_region = {r.region: r.avg_moisture for r in jobs.moisture_by_region(spark, edge).collect()}
    assert by_region == pytest.approx({"North": 23.3325, "South": 11.6})
    avg = jobs.overall_averages(spark, edge).collect()[0]
    assert (avg.avg_soil_moisture, avg.avg_temperature) == (18.82, 19.0)
    per_farm = {r.farm_id: r.readings for r in jobs.readings_per_farm(spark, edge).collect()}
    assert per_farm == {"A": 8, "B": 6, "C": 1, "D": 4, "Z": 1}
    top = jobs.most_affected_region(spark, edge).collect()
    assert [tuple(r) for r in top] == [("North", 2)]


def test_rejected_reasons(spark, edge):
    reasons = sorted((r.reading_id, r.reason) for r in jobs.rejected_readings(spark, edge).collect())
    assert reasons == [
        ("11", "duplicate"), ("11", "invalid_value"), ("12", "invalid_value_and_timestamp"),
        ("4", "duplicate"),
    ]
