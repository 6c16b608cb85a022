"""What became of arriving lines, column profiles from stored sketches, and counted conversions."""

import datetime
from collections import Counter

import pytest

from fixtures import  write_tables
from terrapulse import jobs
from terrapulse.operators import cleaning
from terrapulse.sources.tables import scan_farms, scan_readings


def _numbers(rows, name):
    return sorted(r[name] for r in rows if r[name] is not None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profiles_stay_within_their_bounds(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    readings = jobs.tables.load_readings(spark, tables_dir, keep_arrival=True)
    numbers = cleaning.parse_readings(readings).selectExpr("raw_value", "reading_value AS number", "ingested_at").collect()
    lines = {"sensor_readings.csv": readings.collect(), "farms.csv": jobs.scan_farms(spark, tables_dir).collect()}
    spans = {"all"} | {r.ingested_at.strftime("%Y-%m") for r in lines["sensor_readings.csv"]}
    seen = set()
    for p in jobs.column_profile(spark, tables_dir).collect():
        seen.add((p.source, p.column_name, p.span))
        rows = [r for r in lines[p.source] if p.span in ("all", getattr(r, "ingested_at", DAY).strftime("%Y-%m"))]
        values = Counter(str(r[p.column_name]) for r in rows if r[p.column_name] is not None)
        assert (p.lines, p.null_cells) == (len(rows), len(rows) - sum(values.values()))
        assert p.distinct_values == pytest.approx(len(values), rel=0.05)
        assert len(set(p.frequent_values)) == len(p.frequent_values)
        assert {v for v, n in values.items() if n >= 0.01 * p.lines} <= set(p.frequent_values)
        assert all(values[v] >= 0.005 * p.lines for v in p.frequent_values)
        if p.column_name == "reading_value":
            n = _numbers([r for r in numbers if p.span in ("all", r.ingested_at.strftime("%Y-%m"))], "number")
        else:
            n = _numbers(rows, "area_hectares") if p.column_name == "area_hectares" else []
        for q, value in ((0.05, p.p05), (0.5, p.p50), (0.95, p.p95)):
            if not n:
                assert value is None
                continue
            ranks = [k for k, x in enumerate(n, 1) if x == value]
            assert ranks and ranks[0] - 0.01 * len(n) - 1 <= q * len(n) <= ranks[-1] + 0.01 * len(n) + 1
    assert len(seen) == 6 + 5 * len(spans)


DAY = datetime.datetime(1, 1, 1)


def test_conversions_are_counted(spark, scratch):
    readings = [  # made up for the tests
        ("1", "A", "SoilM", "1", "1/7/20023 8:00"), ("1", "A", "SoilM", "1", "1/7/2023 8:00"), ("2", "A", "SoilMo", "x", " 1/7/20023"),
        ("3", "A", "SoilM", "", "1/7/2023 8:00 "), ("4", "A", None, "NA", "1/7/2023  8:00"),
    ]
    farms = [("A", "N", "Oats", 1, "O", "2020-01-01"), ("A", "N", "Oats", 1, "O", "x"), ("B", "N", "Oats", 1, "O", "2020-02-30"), ("C", "N", "Oats", 1, "O", "NA")]
    out = f"{scratch}/conversions/out"
    found = {(r.column_name, r.conversion): r.cells for r in jobs.conversion_report(spark, write_tables(spark, f"{scratch}/conversions", farms, readings), out).collect()}
    assert found == {
        ("sensor_type", "recoded"): 2, ("reading_ts", "year_repaired"): 2, ("reading_ts", "stripped"): 2,
        ("reading_value", "parsed"): 1, ("reading_value", "failed"): 1, ("reading_ts", "parsed"): 3, ("reading_ts", "failed"): 1,
        ("start_date", "parsed"): 1, ("start_date", "failed"): 1,
    }
    assert [r.reading_id for r in spark.read.parquet(f"{out}/clean_readings").collect()] == ["1"]
