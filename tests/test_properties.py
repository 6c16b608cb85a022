"""Results that must not depend on partitioning, and plans that stay on the JVM."""

import datetime as dt
import random

import pandas as pd
import pytest

from compare import diff, spark_rows
from fixtures import FARM_ROWS, farms_df, readings_df
from terrapulse import jobs
from terrapulse.operators import anomalies, approx, cleaning, daily, streaks
from terrapulse.sources import tables


def _random_readings(seed, n=3000):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        rid = str(rng.randrange(n // 2)) if rng.random() > 0.02 else None
        day = rng.randrange(1, 29)
        value = rng.choice([f"{rng.uniform(0, 60):.2f}", f"{rng.uniform(5, 35):.3f}", "bad", None, "NA"])
        ts = rng.choice([f"{day}/6/2023 {rng.randrange(24)}:{rng.randrange(60)}",
                         f" {day:02d}/06/20023 08:00", "31/02/2023 10:00", None])
        rows.append((rid, rng.choice(["A", "B", "D", "Z", None]),
                     rng.choice(["SoilMoisture", "SoilM", "Temperature", None]), value, ts))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_alerts_do_not_depend_on_partitioning(spark, seed):
    farms = cleaning.clean_farms(tables.scan_farms(farms_df(spark, FARM_ROWS)))
    raw = tables.scan_readings(readings_df(spark, _random_readings(seed)))
    results = []
    for parts in (1, 7):
        clean = cleaning.clean_readings(raw.repartition(parts))
        soil = daily.daily_soil_moisture(daily.daily_metrics(clean, farms))
        results.append(spark_rows(streaks.low_moisture_alerts(soil)))
        results.append(spark_rows(daily.daily_metrics(clean, farms)))
    assert diff(results[0], results[2]) is None
    assert diff(results[1], results[3]) is None


def test_streaks_are_maximal_and_disjoint(spark, data_root):
    runs = jobs.streak_stats(spark, f"{data_root}/sf0.01").toPandas()
    assert (runs.consecutive_days == (pd.to_datetime(runs.end_date) - pd.to_datetime(runs.start_date)).dt.days + 1).all()
    for _, farm in runs.sort_values("start_date").groupby("farm_id"):
        ends = list(farm.end_date)
        starts = list(farm.start_date)
        for prev_end, nxt in zip(ends, starts[1:]):
            assert (nxt - prev_end).days >= 2


def test_cleaning_loses_only_duplicates_and_invalid_rows(spark, data_root):
    folder = f"{data_root}/sf0.01"
    raw = tables.load_readings(spark, folder).count()
    clean = jobs.clean_readings(spark, folder).count()
    rejected = jobs.rejected_readings(spark, folder).count()
    assert raw - rejected == clean


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize("name", ["clean_readings", "daily_metrics", "low_moisture_alerts",
                                  "alert_threshold_sweep", "rejected_readings"])
def test_plans_have_no_python_evaluation(spark, data_root, name):
    plan = getattr(jobs, name)(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def _unpartitioned_windows(plan: str) -> int:
    import re

    windows = [line for line in plan.splitlines() if re.search(r"\bWindow \[", line)]
    partitioned = [line for line in windows if re.search(r"\], \[[^\]]*\], \[[^\]]*\]$", line)]
    return len(windows) - len(partitioned)


def _executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["low_moisture_alerts", "sorted_daily", "alert_threshold_sweep",
                                  "streak_id", "rejected_readings"])
def test_windows_are_partitioned(spark, data_root, name):
    plan = _executed_plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert _unpartitioned_windows(plan) == 0


def test_only_the_ranked_top_ten_uses_a_global_window(spark, data_root):
    # The place numbers are assigned after the limit, over ten rows at most.
    plan = _executed_plan(jobs.top_farms_by_readings(spark, f"{data_root}/sf0.001"))
    assert _unpartitioned_windows(plan) == 1
    assert plan.index("TakeOrderedAndProject") > plan.index("Window")


def test_anomalies_of_flat_and_short_histories(spark):
    days = [("flat", d, 40.0) for d in range(1, 20)] + [("flat", 20, 0.0)]
    days += [("short", 1, 30.0), ("short", 2, 31.0), ("short", 3, 90.0)]
    days += [("steady", d, 30.0 + d % 3) for d in range(1, 25)]
    soil = spark.createDataFrame(days, "farm_id string, day int, reading_value_mean double").selectExpr(
        "farm_id", "make_date(2023, 6, day) AS date", "reading_value_mean"
    )
    scored = anomalies.score_days(soil, anomalies.fit_baselines(soil))
    assert scored.count() == len(days)
    flagged = {(r.farm_id, r.date.day, r.direction) for r in anomalies.learned_moisture_anomalies(soil).collect()}
    assert flagged == {("flat", 20, "low"), ("short", 3, "high")}


def test_approximate_profiles_within_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    clean = jobs.clean_readings(spark, folder)
    est = approx.approx_distinct_farms(jobs.low_moisture_alerts(spark, folder), clean).collect()[0]
    exact_alerts = jobs.low_moisture_alerts(spark, folder).select("farm_id").distinct().count()
    exact_farms = clean.where("farm_id IS NOT NULL").select("farm_id").distinct().count()
    assert abs(est.farms_with_alerts - exact_alerts) <= 0.05 * exact_alerts
    assert abs(est.farms_reporting - exact_farms) <= 0.05 * exact_farms
    quantiles = {r.sensor_type: r for r in approx.approx_reading_quantiles(clean).collect()}
    values = clean.where("sensor_type = 'SoilMoisture'").select("reading_value").toPandas().reading_value
    ordered = sorted(values)
    n = len(ordered)
    for q, got in ((0.05, quantiles["SoilMoisture"].p05), (0.5, quantiles["SoilMoisture"].p50),
                   (0.95, quantiles["SoilMoisture"].p95)):
        ranks = [i for i, v in enumerate(ordered, start=1) if v == got]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_full_run_writes_outputs_and_empty_alerts(spark, scratch, data_root):
    import glob
    import os

    from fixtures import write_tables

    out = f"{scratch}/full_run_out"
    alerts = jobs.full_run(spark, f"{data_root}/sf0.001", out)
    assert alerts.count() == jobs.low_moisture_alerts(spark, f"{data_root}/sf0.001").count()
    for name in ("daily_soil_moisture.csv", "daily_temperature.csv", "low_moisture_alerts.csv",
                 "low_moisture_alerts.json", "pipeline_metadata.json", "run_summary", "dashboard_data"):
        assert os.path.exists(f"{out}/{name}/_SUCCESS"), name
    # A second run over data without dry spells replaces the earlier alerts with empty ones.
    wet = [(str(i), "A", "SoilMoisture", "45", f"{d}/07/2023 08:00") for i, d in enumerate(range(1, 9))]
    wet_folder = write_tables(spark, f"{scratch}/wet", reading_rows=wet)
    assert jobs.full_run(spark, wet_folder, out).count() == 0
    assert spark.read.option("header", True).csv(f"{out}/low_moisture_alerts.csv").count() == 0
    parts = glob.glob(f"{out}/low_moisture_alerts.json/part-*")
    assert all(os.path.getsize(p) == 0 for p in parts)
    summary = {(r.section, r.metric): r.figure for r in spark.read.parquet(f"{out}/run_summary").collect()}
    assert ("key_insights", "total_alerts") not in summary
    assert summary[("key_insights", "avg_soil_moisture")] == "45.00"


def test_bad_kept_farm_date_fails_before_writing(spark, scratch):
    import os

    from fixtures import write_tables
    from terrapulse.operators.cleaning import InvalidFarmDateError

    bad_farms = [("A", "North", "Wheat", 10, "Owner", "31/12/2020")]
    folder = write_tables(spark, f"{scratch}/badfarm", farm_rows=bad_farms)
    out = f"{scratch}/badfarm_out"
    with pytest.raises(InvalidFarmDateError):
        jobs.full_run(spark, folder, out)
    assert not os.path.exists(out)
    # A malformed date on a dropped duplicate line does not fail anything.
    ok = [("A", "North", "Wheat", 10, "Owner", "2020-01-01"), ("A", "North", "Wheat", 10, "Owner", "March 2018")]
    folder = write_tables(spark, f"{scratch}/dupfarm", farm_rows=ok)
    assert jobs.clean_farms(spark, folder).collect()[0].start_date == dt.date(2020, 1, 1)


def test_hot_keys_give_whole_correct_results(spark, scratch):
    """A third of the lines share a null id and a third come from one farm."""
    from compare import duckdb_rows
    from fixtures import write_tables
    from terrapulse import jobs_sql

    rng = random.Random(7)
    rows = []
    for i in range(18000):
        rid = None if i % 3 == 0 else f"R{rng.randrange(9000)}"
        farm = "A" if i % 3 == 1 else rng.choice(["B", "D", "C", "Z"])
        day = 1 + (i // 60) % 28
        value = f"{rng.uniform(5, 40):.2f}" if rng.random() > 0.05 else "bad"
        rows.append((rid, farm, rng.choice(["SoilMoisture", "SoilM", "Temperature"]), value,
                     f"{day}/6/2023 {rng.randrange(24)}:{rng.randrange(60)}"))
    folder = write_tables(spark, f"{scratch}/hot", reading_rows=rows)
    for name in ("dedup_readings", "clean_readings", "rejected_readings", "daily_metrics",
                 "low_moisture_alerts", "readings_per_farm", "quality_report"):
        got = spark_rows(getattr(jobs, name)(spark, folder))
        want = duckdb_rows(folder, getattr(jobs_sql, f"{name.upper()}_SQL"))
        assert diff(got, want) is None, name
