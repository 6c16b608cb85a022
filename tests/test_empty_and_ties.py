"""Every job on header-only tables, and ranking ties on a small built table."""

import inspect

import pytest

from fixtures import write_tables
from terrapulse import jobs

JOBS = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == jobs.__name__
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
)


@pytest.fixture(scope="module")
def empty(spark, scratch):
    return write_tables(spark, f"{scratch}/empty", farm_rows=[], reading_rows=[])


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(spark, empty, name):
    rows = getattr(jobs, name)(spark, empty).collect()
    one_row = {
        "alert_kpis": (0, 0, 0, 0),
        "duplicate_counts": (0, 0),
        "null_cells_removed": (0,),
        "overall_averages": (None, None),
        "approx_distinct_alert_farms": (0.0, 0.0),
    }
    if name in one_row:
        assert [tuple(r) for r in rows] == [one_row[name]]
    elif name == "alert_threshold_sweep":
        assert len(rows) == 12 and all(r.alerts == 0 for r in rows)
    elif name == "unmatched_readings_report":
        assert sorted(tuple(r) for r in rows) == sorted(
            (c, 0) for c in ("null_farm_id", "unknown_farm", "null_region", "null_crop_type",
                             "null_sensor_type", "any"))
    elif name == "source_profile":
        assert sorted(r.rows_loaded for r in rows) == [0, 0]
    elif name in ("quality_report", "lineage_record"):
        assert len(rows) == 1
    elif name == "run_summary":
        assert {r.section for r in rows} == {"data_sources", "data_quality"}
    elif name == "conversion_report":
        assert [r.cells for r in rows] == [0] * 9
    elif name == "landing_file_profile":
        assert [(r.lines, r.header_ok) for r in rows] == [(0, True)]
    else:
        assert rows == []


# Made-up farms and readings for the ranking rules.
TIE_FARMS = [(f"F{i:02d}", "East" if i % 2 else "West", "Oats", 10, "Owner", "2020-01-01") for i in range(12)]
TIE_READINGS = [
    (f"{f}-{d}", f, "SoilMoisture", "10", f"{d}/07/2023 08:00")
    for f in ("F01", "F02", "F03", "F04") for d in (1, 2, 3)
] + [(f"{f}-x{k}", f, "Temperature", "20", "1/7/2023 09:00")
     for f in ("F05", "F06", "F07", "F08", "F09", "F10", "F11") for k in range(2)]


@pytest.fixture(scope="module")
def ties(spark, scratch):
    return write_tables(spark, f"{scratch}/ties", farm_rows=TIE_FARMS, reading_rows=TIE_READINGS)


def test_most_affected_region_tie_goes_to_smallest_farm(spark, ties):
    # East holds F01 and F03, West holds F02 and F04: two alerts each; F01 < F02.
    assert [tuple(r) for r in jobs.most_affected_region(spark, ties).collect()] == [("East", 2)]


def test_first_ten_is_by_id_and_top_ten_by_count(spark, ties):
    first = [r.farm_id for r in jobs.first_ten_farms(spark, ties).collect()]
    assert sorted(first) == [f"F{i:02d}" for i in range(1, 11)]
    top = sorted((r.place, r.farm_id, r.readings) for r in jobs.top_farms_by_readings(spark, ties).collect())
    assert [t[1] for t in top] == ["F01", "F02", "F03", "F04", "F05", "F06", "F07", "F08", "F09", "F10"]
    assert [t[0] for t in top] == list(range(1, 11))


def test_severity_shares(spark, ties):
    rows = {r.severity: (r.alerts, r.pct) for r in jobs.severity_distribution(spark, ties).collect()}
    assert rows == {"CRITICAL": (4, 100.0)}
