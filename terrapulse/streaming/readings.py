"""Structured Streaming jobs over arriving reading lines.

Lines are read as a file stream and each micro-batch is applied to the
incremental tables (terrapulse.plans.incremental) through foreachBatch. The
stream's own checkpoint records which files each micro-batch read; the
tables' commit log records which micro-batches were applied, so a batch that
is replayed after a stop is recognised and skipped, and one that stopped
half way is redone. Late lines are never dropped: they simply update the
days they belong to.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from terrapulse.plans.incremental import IncrementalTables
from terrapulse.sources.tables import scan_readings
from terrapulse.streaming.silences import SilenceWatch

ARRIVAL_ORDER = ("ingested_at", "src_file", "src_line")


def reading_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Raw reading lines, with arrival times, streamed from Parquet files landing in `folder`.

    file_glob selects the reading files among others in the folder; the
    schema is taken from the files already there.
    """
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return scan_readings(reader.parquet(folder), keep_arrival=True)


def run_until_caught_up(
    state: IncrementalTables | SilenceWatch, lines: DataFrame, checkpoint: str, after_batch: Callable[[], object] = lambda: None
) -> None:
    """Processes every line available now, in micro-batches, then stops. after_batch runs after each of them."""

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        state.apply(batch_id, batch)
        after_batch()

    query = (
        lines.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
