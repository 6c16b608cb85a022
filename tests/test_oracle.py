"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import os

import pytest

from compare import diff, duckdb_rows, spark_rows
from terrapulse import jobs, jobs_sql

NAMES = sorted(n[: -len("_SQL")].lower() for n in dir(jobs_sql) if n.endswith("_SQL"))


def _folders(root):
    out = [f"{root}/sf0.001"]
    odd = f"{root}/odd"
    if os.path.exists(f"{odd}/sensor_readings.parquet"):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, name):
    sql = getattr(jobs_sql, f"{name.upper()}_SQL")
    job = getattr(jobs, name)
    for folder in _folders(data_root):
        problem = diff(spark_rows(job(spark, folder)), duckdb_rows(folder, sql))
        assert problem is None, f"{name} at {folder}: {problem}"


def test_flagship_at_larger_scale(spark, data_root):
    folder = f"{data_root}/sf0.01"
    result = spark_rows(jobs.low_moisture_alerts(spark, folder))
    assert diff(result, duckdb_rows(folder, jobs_sql.LOW_MOISTURE_ALERTS_SQL)) is None
