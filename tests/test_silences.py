"""Silences of farms over made-up arrivals, whatever the batches and their order."""

import uuid
from datetime import datetime, timedelta

import pytest

from terrapulse.streaming.silences import SilenceWatch

START = datetime(2023, 7, 1, 23)
# Farm and hours after START. B's gap of 72 hours is none; X isn't registered; the last line sets the latest arrival.
LINES = [("A", 0), ("A", 0), ("A", 5), ("A", 78), ("A", 80), ("B", 0), ("B", 72), ("C", 79), (None, 0), ("X", 0), ("X", 151)]


def _batch(spark, lines):
    return spark.createDataFrame([(f, START + timedelta(hours=h)) for f, h in lines], "farm_id string, ingested_at timestamp_ntz")


def _found(watch, farms):
    hours = lambda t: t and (t - START) / timedelta(hours=1)
    return sorted((r.farm_id, r.region, hours(r.silent_from), hours(r.silent_until)) for r in watch.silences(farms).collect())


@pytest.fixture(scope="module")
def farms(spark):
    return spark.createDataFrame([("A", "North"), ("B", None), ("C", "South"), ("D", "South"), (None, "West")], "farm_id string, region string")


@pytest.mark.parametrize("batches", [[LINES], [LINES[:4], LINES[4:]], [LINES[6:], LINES[:2], [], LINES[2:6]]])
def test_silences_do_not_depend_on_batches(spark, scratch, farms, batches):
    root = f"{scratch}/silences/{uuid.uuid4().hex}"
    for k, lines in enumerate(batches):
        assert SilenceWatch(spark, root).apply(k, _batch(spark, lines))
        assert not SilenceWatch(spark, root).apply(k, _batch(spark, LINES))
    assert _found(SilenceWatch(spark, root), farms) == [("A", "North", 5, 78), ("B", None, 72, None)]


def test_an_open_silence_is_closed_by_the_next_line(spark, scratch, farms):
    watch = SilenceWatch(spark, f"{scratch}/silences/{uuid.uuid4().hex}")
    watch.apply(0, _batch(spark, [("A", 0), ("C", 72)]))
    assert _found(watch, farms) == []
    watch.apply(1, _batch(spark, [("C", 73)]))
    assert _found(watch, farms) == [("A", "North", 0, None)]
    watch.apply(2, _batch(spark, [("A", 90)]))
    assert _found(watch, farms) == [("A", "North", 0, 90)]
    with pytest.raises(ValueError):
        watch.silences(farms, hours=5)
