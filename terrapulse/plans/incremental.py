"""Incremental maintenance of clean readings, daily metrics and alerts.

Batches of raw reading lines (a group of landed files, or one streaming
micro-batch) are applied in order to tables in one state folder on shared
storage. A batch only adds to them, in folders of its own:

- readings/: the first copy of every reading id that is new in the batch,
  valid or not. A later copy never replaces an earlier one.
- partials/: sums and extremes of the batch's valid readings per farm, day,
  sensor type and week of arrival. A row of the daily table is made of the
  partials of all batches when it is read.
- alerts/: when maintained, all low moisture alerts of every farm that got
  soil readings in the batch, so runs are extended, split, regraded or
  withdrawn as late data arrive. A farm's alerts are those of its last batch.
- log/: one row per committed batch (batch id, attempt, files). A batch
  counts only once its log row is written. What an attempt wrote that stopped
  before that is ignored by every reader, so a restart neither loses nor
  double counts lines and nothing has to be deleted.

The work for a batch is in proportion to the batch and the farms in it. Of the
readings of earlier batches only the ids are read, to leave out later copies.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapulse.config import DEFAULT_RULES, READING_COLUMNS, SOIL_MOISTURE, AlertRules
from terrapulse.operators import cleaning, daily, streaks
from terrapulse.operators.dedup import first_per_key
from terrapulse.plans.committed import CommittedTables

_ALERT_FIELDS = "start_date: date, end_date: date, consecutive_days: bigint, avg_moisture: double, region: string, crop_type: string, severity: string"
ALERTS_OF_FARM = f"farm_id string, alerts array<struct<{_ALERT_FIELDS}>>"


@dataclass
class IncrementalTables(CommittedTables):
    """The state folder of one incrementally maintained pipeline.

    Without farms only the clean readings are maintained. The first of the
    order columns is the time at which a line arrived.
    """

    farms: DataFrame | None
    order: Sequence[str]
    rules: AlertRules = DEFAULT_RULES
    maintain_alerts: bool = True

    schemas: ClassVar[dict[str, str]] = {
        "readings": "reading_id string, farm_id string, sensor_type string, reading_value double, "
                    "reading_ts timestamp_ntz, arrival_week date, valid boolean",
        "partials": "farm_id string, date date, sensor_type string, arrival_week date, _sum decimal(38,6), "
                    "reading_value_count bigint, _min double, _max double, _std double",
        "alerts": ALERTS_OF_FARM,
    }

    def done_files(self) -> DataFrame:
        return self.log().select(F.explode("files").alias("file_name"))

    def clean_readings(self) -> DataFrame:
        return self.committed("readings").where("valid").select(*READING_COLUMNS)

    def daily_metrics(self) -> DataFrame:
        return daily.daily_from_partials(daily.merge_partials(self.committed("partials")), self.farms)

    def alerts(self) -> DataFrame:
        return latest_alerts(self.committed("alerts"))

    # Applying a batch ------------------------------------------------------------

    def _unseen(self, firsts: DataFrame) -> DataFrame:
        """First copies whose reading id no committed batch has.

        Committed ids are first narrowed to those in this batch: a semi join
        whose small side (the batch's ids) the optimizer can broadcast, so the
        committed side is scanned and filtered rather than shuffled.
        """
        ids = firsts.select(F.col("reading_id").alias("_id"))
        seen = self.committed("readings").select(F.col("reading_id").alias("_seen"))
        hits = seen.join(ids, seen["_seen"].eqNullSafe(ids["_id"]), "left_semi")
        return firsts.join(hits, firsts["reading_id"].eqNullSafe(hits["_seen"]), "left_anti")

    def apply(self, batch_id: int, lines: DataFrame, files: Sequence[str] = ()) -> bool:
        """Applies one batch of scanned reading lines; False when it was already committed.

        lines carries the five reading columns plus the order columns.
        """
        last = self.last_batch()
        if batch_id <= last:
            return False
        attempt = uuid.uuid4().hex
        typed = cleaning.parse_readings(lines.select(*READING_COLUMNS, *self.order), keep_raw=False)
        firsts = first_per_key(typed, "reading_id", self.order)
        if last >= 0:
            firsts = self._unseen(firsts)
        week = F.date_trunc("week", F.col(self.order[0])).cast("date")
        new = firsts.select(*READING_COLUMNS, week.alias("arrival_week"), cleaning.is_valid_reading().alias("valid"))
        new = self._write("readings", new, batch_id, attempt)
        if self.farms is not None:
            partials = daily.reading_partials(new.where("valid"), by=("arrival_week",))
            partials = self._write("partials", partials.select(*self.columns("partials")), batch_id, attempt)
            if self.maintain_alerts:
                self._write("alerts", self._alerts_of_farms_in(partials), batch_id, attempt)
        self._commit(batch_id, attempt, files)
        return True

    def _alerts_of_farms_in(self, partials: DataFrame) -> DataFrame:
        """Per farm with soil readings in the new partials, its alerts over all batches, possibly none."""
        is_soil = F.col("sensor_type") == SOIL_MOISTURE
        touched = partials.where(is_soil).select("farm_id").distinct()
        so_far = self.committed("partials").drop("batch_id", "attempt").unionByName(partials).where(is_soil)
        soil = daily.daily_from_partials(daily.merge_partials(so_far.join(touched, "farm_id", "left_semi")), self.farms)
        return alerts_of_farms(touched, soil, self.rules)


def alerts_of_farms(farm_ids: DataFrame, soil: DataFrame, rules: AlertRules) -> DataFrame:
    """Per farm id, the list of its alerts in the daily soil table, possibly empty."""
    alert = F.struct(*[c for c in streaks.ALERT_COLUMNS if c != "farm_id"])
    found = streaks.low_moisture_alerts(soil, rules).groupBy("farm_id").agg(F.collect_list(alert).alias("alerts"))
    none = F.array().cast(f"array<struct<{_ALERT_FIELDS}>>")
    return farm_ids.join(found, "farm_id", "left").select("farm_id", F.coalesce("alerts", none).alias("alerts"))


def latest_alerts(per_farm: DataFrame) -> DataFrame:
    """The alerts of every farm's last batch."""
    last = per_farm.groupBy("farm_id").agg(F.max_by("alerts", "batch_id").alias("alerts"))
    return last.select("farm_id", F.inline("alerts")).select(*streaks.ALERT_COLUMNS)


def refresh_daily_from_landing(
    state: IncrementalTables,
    landing_files: DataFrame,
    raw_lines: DataFrame,
    files_per_batch: int = 1,
    max_batches: int | None = None,
    backlog_batches: int | None = None,
) -> IncrementalTables:
    """Applies every landed reading file that no committed batch has applied yet.

    Files are told by name and taken in landed_at, file_name order, so files
    that land later, even with an earlier landed_at, and another batch size
    lose none and repeat none. Lines take their file's landed_at: of copies in
    one batch the first in landed_at, src_file, src_line order counts, and a
    reading of an earlier batch is never replaced. max_batches stops after that
    many batches (a later call resumes). Every batch looks through the ids of all
    earlier readings, so backlog_batches makes batches larger where the files
    that wait now would otherwise take more batches than that. The range of a
    batch's file names is pushed into the scan as a filter, so the readings are
    not read whole for every batch.
    """
    landed = landing_files.where(F.col("dataset") == "sensor_readings").select("file_name", "landed_at")
    if backlog_batches:
        backlog = landed.join(state.done_files(), "file_name", "left_anti").count()
        files_per_batch = max(files_per_batch, math.ceil(backlog / backlog_batches))
    applied = 0
    while max_batches is None or applied < max_batches:
        waiting = landed.join(state.done_files(), "file_name", "left_anti")
        these = waiting.orderBy("landed_at", "file_name").limit(files_per_batch).collect()
        if not these:
            break
        names = [r.file_name for r in these]
        times = state.spark.createDataFrame(these, landed.schema).withColumnRenamed("file_name", "src_file")
        lines = raw_lines.where(F.col("src_file").between(min(names), max(names))).join(F.broadcast(times), "src_file")
        state.apply(state.last_batch() + 1, lines, names)
        applied += 1
    return state
