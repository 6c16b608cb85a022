"""Taking back days of arrival from daily metrics and alerts, over made-up readings."""

import uuid
from datetime import date, datetime

import pytest

from compare import diff, spark_rows
from fixtures import READINGS_SCHEMA, farms_df
from terrapulse.operators import cleaning, daily, streaks
from terrapulse.plans.withdrawal import WithdrawableDaily
from terrapulse.sources.tables import scan_farms, scan_readings

# Reading, farm, value, day of July of the reading, and day of July on which the line arrived.
LINES = [
    ("1", "A", "25", 1, 2), ("2", "A", "25", 2, 3), ("3", "A", "90", 3, 4), ("3", "A", "25", 3, 9), ("3", "A", "27", 3, 10),
    ("4", "B", "10", 1, 4), ("5", "B", "abc", 2, 4), ("5", "B", "12", 2, 8), ("6", "B", "14", 2, 4),
    ("7", "D", "20", 1, 4), ("7", "A", "80", 5, 8), (None, "D", "21", 2, 4), (None, "D", "22", 2, 9), ("8", "Z", "1", 1, 4),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(i, f, "SoilMoisture", v, f"{day:02}/07/2023 08:00", "readings.csv", k, datetime(2023, 7, arrived, 12)) for k, (i, f, v, day, arrived) in enumerate(LINES)]
    return scan_readings(spark.createDataFrame(rows, READINGS_SCHEMA), keep_arrival=True)


@pytest.fixture(scope="module")
def farms(spark):
    return cleaning.clean_farms(scan_farms(farms_df(spark)))


def _check(state, lines, farms, days):
    """The state's tables equal those made from the lines that did not arrive on these days."""
    left = lines.where(~lines["ingested_at"].cast("date").isin([date(2023, 7, d) for d in days])) if days else lines
    metrics = daily.daily_metrics(cleaning.clean_readings(left), farms)
    assert diff(spark_rows(state.daily_metrics()), spark_rows(metrics)) is None
    assert diff(spark_rows(state.alerts()), spark_rows(streaks.low_moisture_alerts(daily.daily_soil_moisture(metrics)))) is None
    assert state.withdrawn_dates() == {date(2023, 7, d) for d in days}


@pytest.mark.parametrize("steps", [[[4]], [[4], [9]], [[9, 4]], [[9], [4, 9], [8, 10]], [[2, 3, 4, 8, 9, 10]], [[30]]])
def test_what_is_left_counts_as_if_the_rest_had_never_landed(spark, scratch, lines, farms, steps):
    root, gone = f"{scratch}/withdrawal/{uuid.uuid4().hex}", set()
    for step in steps:
        state = WithdrawableDaily(spark, root, lines, farms)
        assert state.withdraw([date(2023, 7, d) for d in step])
        gone |= set(step)
        _check(state, lines, farms, gone)
    assert not state.withdraw([date(2023, 7, d) for d in gone])


def test_restored_copy_completes_an_alert(spark, scratch, lines, farms):
    state = WithdrawableDaily(spark, f"{scratch}/withdrawal/{uuid.uuid4().hex}", lines, farms)
    state.build()
    assert state.alerts().count() == 0
    state.withdraw([date(2023, 7, 4)])
    assert [(r.farm_id, r.start_date.day, r.end_date.day) for r in state.alerts().collect()] == [("A", 1, 3)]


def test_a_stop_leaves_the_older_tables(spark, scratch, lines, farms, monkeypatch):
    state = WithdrawableDaily(spark, f"{scratch}/withdrawal/{uuid.uuid4().hex}", lines, farms)
    state.build()

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(WithdrawableDaily, "_commit", stop)
        with pytest.raises(KeyboardInterrupt):
            state.withdraw([date(2023, 7, 4)])
    _check(state, lines, farms, [])
    assert state.withdraw([date(2023, 7, 4)])
    _check(state, lines, farms, [4])
