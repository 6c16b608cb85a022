"""The whole batch run: load, clean, transform, and write every output.

A malformed start date in a kept farm row fails the run before anything is
written. The copies of each reading are numbered and all lines parsed once;
the later copies go to the quarantine, the first ones feed the quality counters
and, through one aggregate per farm, day and sensor type, the daily tables
and per-farm counts. Only the judged lines and that aggregate are persisted for
the run (recomputed from lineage if an executor is lost).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from terrapulse.config import DEFAULT_RULES, FARM_COLUMNS, READING_COLUMNS, AlertRules
from terrapulse.operators import cleaning, daily, quality, rollups, streaks
from terrapulse.plans.batch import RawInputs
from terrapulse.sources import sinks


@dataclass(frozen=True)
class RunOutputs:
    """Where a run writes each of its outputs, below one folder."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def daily_soil_moisture(self) -> str:
        return self.path("daily_soil_moisture.csv")

    @property
    def daily_temperature(self) -> str:
        return self.path("daily_temperature.csv")

    @property
    def alerts_table(self) -> str:
        return self.path("low_moisture_alerts")

    @property
    def alerts_csv(self) -> str:
        return self.path("low_moisture_alerts.csv")

    @property
    def alerts_json(self) -> str:
        return self.path("low_moisture_alerts.json")

    @property
    def lineage(self) -> str:
        return self.path("pipeline_metadata.json")

    @property
    def summary(self) -> str:
        return self.path("run_summary")

    @property
    def dashboard(self) -> str:
        return self.path("dashboard_data")

    @property
    def quarantine(self) -> str:
        return self.path("rejected_readings")


def run_pipeline(
    raw: RawInputs,
    output_dir: str,
    rules: AlertRules = DEFAULT_RULES,
    execution_timestamp: str | None = None,
) -> DataFrame:
    """Runs the whole batch job and returns the low moisture alerts it wrote.

    The returned DataFrame reads the written alert table back, so it stands
    on its own once the run's cached data is released.
    """
    started = execution_timestamp or datetime.now().isoformat()
    out = RunOutputs(output_dir)

    cleaning.check_farm_dates(raw.farms)

    farms = cleaning.clean_farms(raw.farms)
    readings = raw.readings.select(*READING_COLUMNS, "src_file", "src_line")
    judged = cleaning.judged_readings(readings).persist(StorageLevel.MEMORY_AND_DISK)
    typed = judged.where("_copy = 1")
    clean = typed.where(cleaning.is_valid_reading()).select(*READING_COLUMNS)
    partials = daily.reading_partials(clean).persist(StorageLevel.MEMORY_AND_DISK)
    metrics = daily.daily_from_partials(partials, farms)
    soil = daily.daily_soil_moisture(metrics)
    temperature = daily.daily_temperature(metrics)
    alerts = streaks.low_moisture_alerts(soil, rules).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sinks.write_csv(soil, out.daily_soil_moisture)
        sinks.write_csv(temperature, out.daily_temperature)
        sinks.write_table(alerts, out.alerts_table)
        sinks.write_csv(alerts, out.alerts_csv)
        sinks.write_json_records(alerts, out.alerts_json)

        profile = quality.source_profile(raw.farms.select(*FARM_COLUMNS), readings)
        report = quality.quality_report_from_typed(raw.farms, readings, typed)
        sinks.write_json_records(quality.lineage_record(profile, report, started), out.lineage)

        summary = quality.run_summary(
            profile,
            report,
            rollups.alert_kpis(alerts),
            rollups.most_affected_region(alerts),
            rollups.overall_averages(metrics),
        )
        sinks.write_table(summary, out.summary)
        dashboard = rollups.dashboard_data(
            rollups.moisture_by_region(soil),
            rollups.temperature_trend(temperature),
            rollups.severity_distribution(alerts),
            rollups.first_ten_farms(rollups.readings_per_farm_from_partials(partials)),
        )
        sinks.write_table(dashboard, out.dashboard)
        sinks.write_table(cleaning.rejected_from(judged), out.quarantine)
    finally:
        judged.unpersist()
        partials.unpersist()
        alerts.unpersist()
    return raw.readings.sparkSession.read.parquet(out.alerts_table)
