"""Farms that fall silent, watched over the stream of reading lines.

Of every batch only the first and last arrival per farm and day are kept. A
silence is longer than a day, so it lies between two days with lines, and the
silences follow from these few rows whatever the batches were and in whatever
order they came. A silence shows as open once anything has arrived late enough
after a farm's last line, and is closed by the farm's next line.
"""

from __future__ import annotations

import uuid
from typing import ClassVar

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrapulse.plans.committed import CommittedTables

SILENT_HOURS = 72


class SilenceWatch(CommittedTables):
    """First and last arrivals per farm and day of all lines so far, known farm or not."""

    schemas: ClassVar[dict[str, str]] = {
        "arrivals": "farm_id string, arrival_date date, first_at timestamp_ntz, last_at timestamp_ntz",
    }

    def apply(self, batch_id: int, lines: DataFrame) -> bool:
        """Adds one batch of scanned lines with their ingested_at; False when it was already committed."""
        if batch_id <= self.last_batch():
            return False
        attempt = uuid.uuid4().hex
        arrivals = lines.groupBy("farm_id", F.to_date("ingested_at").alias("arrival_date")).agg(
            F.min("ingested_at").alias("first_at"), F.max("ingested_at").alias("last_at")
        )
        self._write("arrivals", arrivals, batch_id, attempt)
        self._commit(batch_id, attempt)
        return True

    def silences(self, farms: DataFrame, hours: int = SILENT_HOURS) -> DataFrame:
        """Spans of more than so many hours without a line of a farm; silent_until is null while one lasts.

        farms holds one row per farm_id with its region; farms that never sent
        a line have no row. The window is over a farm's days, not its lines.
        """
        if hours < 24:
            raise ValueError(f"a silence lasts a day or more, not {hours} hours")
        days = self.committed("arrivals").groupBy("farm_id", "arrival_date").agg(
            F.min("first_at").alias("first_at"), F.max("last_at").alias("silent_from")
        )
        latest = days.agg(F.max("silent_from").alias("latest"))  # one row
        known = days.join(farms.where("farm_id is not null").select("farm_id", "region"), "farm_id")
        following = F.lead("first_at").over(Window.partitionBy("farm_id").orderBy("arrival_date"))
        spans = known.withColumn("silent_until", following).crossJoin(latest)
        limit = F.col("silent_from") + F.expr(f"interval {hours} hours")
        return spans.where(F.coalesce("silent_until", "latest") > limit).select("farm_id", "region", "silent_from", "silent_until")
