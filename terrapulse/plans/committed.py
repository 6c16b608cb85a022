"""Tables that grow by batches, each of which counts as a whole or not at all.

A batch writes its rows to folders of its own below one state folder on shared
storage. It counts once its row is in log/, which is written last. What an
attempt wrote that stopped before that is ignored by every reader, so a restart
neither loses nor repeats anything and nothing has to be deleted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.sources.tables import read_stored

_LOG = "batch_id bigint, attempt string, files array<string>"


@dataclass
class CommittedTables:
    """The state folder of one pipeline. schemas gives the columns of its tables by name."""

    spark: SparkSession
    root: str

    schemas: ClassVar[dict[str, str]] = {}

    def _path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def columns(self, name: str) -> list[str]:
        return [field.split()[0] for field in self.schemas[name].replace("(38,6)", "").split(", ")]

    def log(self) -> DataFrame:
        return read_stored(self.spark, self._path("log"), _LOG)

    def last_batch(self) -> int:
        """Id of the last committed batch, or -1 when none is."""
        top = self.log().agg(F.max("batch_id")).first()[0]
        return -1 if top is None else int(top)

    def committed(self, name: str) -> DataFrame:
        """The rows that committed batches wrote to a table, with batch_id and attempt."""
        stored = read_stored(self.spark, self._path(name), f"{self.schemas[name]}, batch_id bigint, attempt string")
        return stored.join(self.log().select("batch_id", "attempt"), ["batch_id", "attempt"], "left_semi")

    def _write(self, name: str, rows: DataFrame, batch_id: int, attempt: str) -> DataFrame:
        """Writes an attempt's rows of a table to its own folder and returns them read back."""
        path = f"{self._path(name)}/batch_id={batch_id}/attempt={attempt}"
        rows.write.parquet(path)
        return self.spark.read.schema(self.schemas[name]).parquet(path)

    def _commit(self, batch_id: int, attempt: str, files: Sequence[str] = ()) -> None:
        """Marks the batch as applied; until this row exists its work is ignored."""
        self.spark.createDataFrame([(batch_id, attempt, list(files))], _LOG).coalesce(1).write.mode("append").parquet(self._path("log"))
