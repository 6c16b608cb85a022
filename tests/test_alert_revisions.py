"""How arriving readings change alerts: every kind of change, open weeks, and stops between two batches."""

import datetime
import uuid

import pytest

from fixtures import READINGS_SCHEMA
from terrapulse.operators.revisions import alert_revisions, alert_versions
from terrapulse.plans.incremental import IncrementalTables
from terrapulse.sources.tables import scan_readings
from terrapulse.streaming.alert_revisions import AlertRevisionLog
from terrapulse.streaming.readings import ARRIVAL_ORDER

D = datetime.date


def _soil(spark, rows):
    """Partial sums, made up for the tests: farm, step, {day of July: value of one reading}."""
    data = [(f, "North", "Oats", D(2023, 7, day), D(2023, 8, step), float(value), 1) for f, step, days in rows for day, value in days.items()]
    return spark.createDataFrame(
        data, "farm_id string, region string, crop_type string, date date, step date, v double, reading_value_count bigint"
    ).selectExpr("* except(v)", "CAST(v AS DECIMAL(28,6)) AS _sum")


def _changes(df):
    return sorted((r.batch_start.day, r.farm_id, r.change, r.start_date.day, r.end_date.day, r.severity) for r in df.collect())


def test_every_change(spark):
    rows = [
        # Two alerts; then a wet reading late for day 3 cuts the first, and day 11 joins nothing.
        ("extended", 1, {1: 25, 2: 25, 3: 25}), ("extended", 2, {4: 25}),
        ("split", 1, dict.fromkeys(range(1, 8), 25)), ("split", 2, {4: 95}),
        ("withdrawn", 1, {1: 25, 2: 25, 3: 25}), ("withdrawn", 2, {2: 95}),
        ("shortened", 1, {1: 25, 2: 25, 3: 25, 4: 25}), ("shortened", 2, {4: 95}),
        ("regraded", 1, {1: 21, 2: 21, 3: 21}), ("regraded", 2, {2: 1}),
        # The gap between two alerts is filled: one alert that has a day in neither.
        ("joined", 1, {1: 25, 2: 25, 3: 25, 5: 25, 6: 25, 7: 25}), ("joined", 2, {4: 25}),
        # The mean moves, the span and severity don't.
        ("same", 1, {1: 25, 2: 25, 3: 25}), ("same", 2, {2: 26}), ("same", 3, {20: 60}),
        ("later", 1, {1: 60}), ("later", 3, {2: 10, 3: 10, 4: 10}),
    ]
    w, c = "WARNING", "CRITICAL"
    assert _changes(alert_revisions(alert_versions(_soil(spark, rows)))) == sorted([
        (1, "extended", "added", 1, 3, w), (2, "extended", "extended", 1, 4, w),
        (1, "split", "added", 1, 7, w), (2, "split", "split", 1, 7, w),
        (1, "withdrawn", "added", 1, 3, w), (2, "withdrawn", "withdrawn", 1, 3, w),
        (1, "shortened", "added", 1, 4, w), (2, "shortened", "shortened", 1, 4, w),
        (1, "regraded", "added", 1, 3, w), (2, "regraded", "regraded", 1, 3, c),
        (1, "joined", "added", 1, 3, w), (1, "joined", "added", 5, 7, w), (2, "joined", "extended", 1, 7, w),
        (1, "same", "added", 1, 3, w), (3, "later", "added", 2, 4, c),
    ])


def _lines(spark, rows):
    """Reading lines made up for the tests: id, day of July, value, day of August on which it arrived."""
    data = [(i, "A", "SoilMoisture", str(v), f"{day}/07/2023 08:00", "f.csv", k, datetime.datetime(2023, 8, arrived, 9))
            for k, (i, day, v, arrived) in enumerate(rows)]
    return scan_readings(spark.createDataFrame(data, READINGS_SCHEMA), keep_arrival=True)


# 1 August 2023 is a Tuesday: weeks begin on 31 July, 7 and 14 August.
WEEKS = [
    [("1", 1, 25, 1), ("2", 2, 25, 1)],
    [("3", 3, 25, 2)],                          # the same week, in another batch
    [("4", 4, 25, 8), ("1", 1, 99, 8)],         # a later copy of reading 1 changes nothing
    [("5", 3, 95, 15), ("5", 3, 5, 16)],
]
WANT = [(7, "A", "extended", 1, 4, "WARNING"), (14, "A", "withdrawn", 1, 4, "WARNING"), (31, "A", "added", 1, 3, "WARNING")]


@pytest.fixture
def farms(spark):
    return spark.createDataFrame([("A", "North", "Oats")], "farm_id string, region string, crop_type string")


def _log(spark, root, farms, kind=AlertRevisionLog):
    return kind(IncrementalTables(spark=spark, root=root, farms=farms, order=ARRIVAL_ORDER, maintain_alerts=False))


def test_batches_of_any_size_give_the_same_log(spark, scratch, farms):
    for batches in (WEEKS, [WEEKS[0] + WEEKS[1] + WEEKS[2], WEEKS[3]]):
        log = _log(spark, f"{scratch}/revisions/{uuid.uuid4().hex}", farms)
        assert log.update() is False and log.revisions().count() == 0
        for k, lines in enumerate(batches):
            log.state.apply(k, _lines(spark, lines))
            log.update()
        assert _changes(log.revisions()) == sorted(WANT[::2][1:] + WANT[:1])  # the last week is still open
        log.update(input_ended=True)
        assert _changes(log.revisions()) == sorted(WANT)
        assert log.update(input_ended=True) is False


class _StopsBeforeCommit(AlertRevisionLog):
    """Fails the first commit, as if the job were stopped right before it."""

    stopped = False

    def _commit(self, *row):
        if not type(self).stopped:
            type(self).stopped = True
            raise RuntimeError("stopped before commit")
        super()._commit(*row)


def test_stop_between_batches_loses_and_repeats_nothing(spark, scratch, farms):
    root = f"{scratch}/revisions/{uuid.uuid4().hex}"
    log = _log(spark, root, farms, _StopsBeforeCommit)
    log.state.apply(0, _lines(spark, WEEKS[0] + WEEKS[1]))
    log.update()
    log.state.apply(1, _lines(spark, WEEKS[2]))
    with pytest.raises(RuntimeError):
        log.update()
    restarted = _log(spark, root, farms)
    assert restarted.revisions().count() == 0
    assert restarted.state.apply(1, _lines(spark, WEEKS[2])) is False  # the stream repeats its last batch
    restarted.update()
    restarted.state.apply(2, _lines(spark, WEEKS[3]))
    restarted.update(input_ended=True)
    assert _changes(restarted.revisions()) == sorted(WANT)


def test_lines_for_a_logged_week_count_in_the_next(spark, scratch, farms):
    log = _log(spark, f"{scratch}/revisions/{uuid.uuid4().hex}", farms)
    log.state.apply(0, _lines(spark, WEEKS[0]))
    log.update(input_ended=True)
    log.state.apply(1, _lines(spark, WEEKS[1]))
    log.update(input_ended=True)
    assert _changes(log.revisions()) == [(7, "A", "added", 1, 3, "WARNING")]
