"""The command-line runner."""

from terrapulse.__main__ import job_names, main


def test_lists_every_job():
    names = job_names()
    assert "low_moisture_alerts" in names and "full_run" in names and "_written" not in names


def test_runs_a_job_and_the_whole_run(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    assert main(["job", "alert_kpis", folder, f"{scratch}/cli_kpis"]) == 0
    assert spark.read.parquet(f"{scratch}/cli_kpis").count() == 1
    assert main(["run", folder, f"{scratch}/cli_run", "--timestamp", "2023-10-31T08:00:00"]) == 0
    lineage = spark.read.json(f"{scratch}/cli_run/pipeline_metadata.json").first()
    assert lineage.execution_timestamp == "2023-10-31T08:00:00"
