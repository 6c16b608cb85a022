"""Taking back what arrived on faulty days from daily metrics that exist already.

The state folder keeps the first copy of every reading with its day of arrival,
the daily partial sums and the alerts of each farm. A withdrawal looks for
readings whose counting copy arrived on the days in question, takes their next
copy from the raw lines, and works out anew only the farm days that either copy
belongs to and the alerts of those farms. Its rows replace the older ones once
it is committed as a whole, together with the days that it withdrew.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapulse.config import DEFAULT_RULES, READING_COLUMNS, SOIL_MOISTURE, AlertRules
from terrapulse.operators import cleaning, daily
from terrapulse.operators.dedup import FILE_ORDER
from terrapulse.plans.committed import CommittedTables
from terrapulse.plans.incremental import ALERTS_OF_FARM, alerts_of_farms, latest_alerts


@dataclass
class WithdrawableDaily(CommittedTables):
    """Daily metrics and alerts over raw lines, of which days of arrival can be taken back.

    lines are the scanned reading lines with ingested_at; they stay as they are.
    """

    lines: DataFrame
    farms: DataFrame
    rules: AlertRules = DEFAULT_RULES

    schemas: ClassVar[dict[str, str]] = {
        "readings": "reading_id string, farm_id string, sensor_type string, reading_value double, "
                    "reading_ts timestamp_ntz, arrival_date date",
        "partials": "farm_id string, date date, sensor_type string, _sum decimal(38,6), "
                    "reading_value_count bigint, _min double, _max double, _std double",
        "alerts": ALERTS_OF_FARM,
        "withdrawn": "arrival_date date",
        "repeated": "reading_id string",
    }

    def withdrawn_dates(self) -> set[datetime.date]:
        """The days taken back so far."""
        return {r.arrival_date for r in self.committed("withdrawn").select("arrival_date").distinct().collect()}

    def _partials(self) -> DataFrame:
        """The latest partial of each farm, day and sensor type; one without readings counts as none."""
        rest = F.struct("batch_id", *[c for c in self.columns("partials") if c not in daily.DAILY_KEYS])
        latest = self.committed("partials").groupBy(*daily.DAILY_KEYS).agg(F.max_by(rest, "batch_id").alias("_p"))
        return latest.select(*daily.DAILY_KEYS, "_p.*").where("reading_value_count > 0").drop("batch_id")

    def daily_metrics(self) -> DataFrame:
        return daily.daily_from_partials(self._partials(), self.farms)

    def alerts(self) -> DataFrame:
        return latest_alerts(self.committed("alerts"))

    def _first_copies(self, lines: DataFrame) -> DataFrame:
        """The counting copy of each reading, valid or not, with its day of arrival."""
        dated = lines.select(*READING_COLUMNS, *FILE_ORDER, F.to_date("ingested_at").alias("arrival_date"))
        return cleaning.typed_readings(dated, keep_raw=False).select(*self.columns("readings"))

    def build(self) -> None:
        """Makes the tables from all lines, unless they exist."""
        if self.last_batch() >= 0:
            return
        attempt = uuid.uuid4().hex
        readings = self._write("readings", self._first_copies(self.lines), 0, attempt)
        partials = self._write("partials", self._sums(readings), 0, attempt)
        soil = daily.daily_soil_moisture(daily.daily_from_partials(partials, self.farms))
        self._write("alerts", alerts_of_farms(soil.select("farm_id").distinct(), soil, self.rules), 0, attempt)
        self._commit(0, attempt)

    def _sums(self, readings: DataFrame) -> DataFrame:
        valid = readings.where(cleaning.is_valid_reading() & F.col("sensor_type").isNotNull())
        return daily.reading_partials(valid).select(*self.columns("partials"))

    def withdraw(self, dates: Iterable[datetime.date]) -> bool:
        """Takes back all lines that arrived on these dates; False if they all were before."""
        self.build()
        before = self.withdrawn_dates()
        new = sorted(set(dates) - before)
        if not new:
            return False
        batch_id, attempt = self.last_batch() + 1, uuid.uuid4().hex
        # A reading's older copies are all withdrawn, so one row of it is left at most.
        counting = self.committed("readings").drop("batch_id", "attempt").where(~F.col("arrival_date").isin(*before))
        lost = counting.where(F.col("arrival_date").isin(new))
        ids = lost.select(F.col("reading_id").alias("_lost"))
        left = self.lines.where(~F.to_date("ingested_at").isin([*before, *new]))
        # Few readings have other copies; their ids, once stored, are mostly small enough to be sent to the lines.
        again = left.select("reading_id").join(ids, left["reading_id"].eqNullSafe(ids["_lost"]), "left_semi").distinct()
        again = self._write("repeated", again, batch_id, attempt).select(F.col("reading_id").alias("_again"))
        left = left.join(again, left["reading_id"].eqNullSafe(again["_again"]), "left_semi")
        restored = self._write("readings", self._first_copies(left), batch_id, attempt)

        touched = self._sums(lost.unionByName(restored)).select(*daily.DAILY_KEYS)
        now = counting.where(~F.col("arrival_date").isin(new)).unionByName(restored).withColumn("date", F.to_date("reading_ts"))
        sums = self._sums(now.join(touched, list(daily.DAILY_KEYS), "left_semi").drop("date"))
        sums = touched.join(sums, list(daily.DAILY_KEYS), "left").fillna(0, ["reading_value_count"])
        partials = self._write("partials", sums.select(*self.columns("partials")), batch_id, attempt)

        is_soil = F.col("sensor_type") == SOIL_MOISTURE
        farm_ids = partials.where(is_soil).select("farm_id").distinct()
        older = self._partials().where(is_soil).join(farm_ids, "farm_id", "left_semi")
        soil = older.join(partials, list(daily.DAILY_KEYS), "left_anti").unionByName(partials.where(is_soil & (F.col("reading_value_count") > 0)))
        self._write("alerts", alerts_of_farms(farm_ids, daily.daily_from_partials(soil, self.farms), self.rules), batch_id, attempt)
        self._write("withdrawn", self.spark.createDataFrame([(d,) for d in new], "arrival_date date"), batch_id, attempt)
        self._commit(batch_id, attempt)
        return True
