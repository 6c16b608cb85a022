"""A log of how each week's arrivals changed the low moisture alerts.

A week of arrivals is compared with what was known before it once it is over:
as soon as a line of a later week has arrived, or when the caller says that the
input has ended. Its revisions are appended to revisions/ in the state folder
and count once revision_log/ names them, so a stop in between neither loses nor
repeats any. Lines that arrive for a week already logged count in the next one.
"""

from __future__ import annotations

import datetime
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapulse.config import SOIL_MOISTURE
from terrapulse.operators.daily import groupable_farms
from terrapulse.operators.revisions import REVISIONS, alert_revisions, alert_versions
from terrapulse.plans.incremental import IncrementalTables
from terrapulse.session import shuffle_parts
from terrapulse.sources.tables import read_stored

#: The step of everything that was known at the last logged week.
BEFORE = datetime.date(1900, 1, 1)
_LOG = "through date, last_batch bigint, attempt string"


@dataclass
class AlertRevisionLog:
    """The revisions of the alerts over the partial sums that an incremental state keeps."""

    state: IncrementalTables

    def _path(self, name: str) -> str:
        return f"{self.state.root.rstrip('/')}/{name}"

    def _log(self) -> DataFrame:
        return read_stored(self.state.spark, self._path("revision_log"), _LOG)

    def revisions(self) -> DataFrame:
        """All logged revisions."""
        stored = read_stored(self.state.spark, self._path("revisions"), f"{REVISIONS}, attempt string")
        return stored.join(self._log().select("attempt"), "attempt", "left_semi").drop("attempt")

    def _commit(self, through: datetime.date, last_batch: int, attempt: str) -> None:
        row = self.state.spark.createDataFrame([(through, last_batch, attempt)], _LOG)
        row.coalesce(1).write.mode("append").parquet(self._path("revision_log"))

    def update(self, input_ended: bool = False) -> bool:
        """Logs the weeks that are over; False if there are none."""
        last_batch = self.state.last_batch()
        done = self._log().orderBy(F.desc("through"), F.desc("last_batch")).first()
        step = F.col("arrival_week")
        if done:
            known = (F.col("batch_id") <= done.last_batch) & (step <= F.lit(done.through))
            step = F.when(known, F.lit(BEFORE)).otherwise(F.greatest(step, F.lit(done.through + datetime.timedelta(7))))
        partials = self.state.committed("partials").where(F.col("batch_id") <= last_batch).withColumn("step", step)
        first, latest = partials.where(F.col("step") > F.lit(BEFORE)).agg(F.min("step"), F.max("step")).first()
        if latest and not input_ended:
            latest -= datetime.timedelta(7)
        if latest is None or latest < first:
            return False
        soil = partials.where((F.col("sensor_type") == SOIL_MOISTURE) & (F.col("step") <= F.lit(latest)))
        # All that follows is by farm, and a farm has few sums for each day.
        soil = soil.repartition(shuffle_parts(self.state.spark), "farm_id")
        touched = soil.where(F.col("step") > F.lit(BEFORE)).select("farm_id").distinct()
        soil = soil.join(touched, "farm_id", "left_semi").join(groupable_farms(self.state.farms), "farm_id")
        found = alert_revisions(alert_versions(soil, self.state.rules)).where(F.col("batch_start") > F.lit(BEFORE))
        attempt = uuid.uuid4().hex
        found.write.parquet(f"{self._path('revisions')}/attempt={attempt}")
        self._commit(latest, last_batch, attempt)
        return True
