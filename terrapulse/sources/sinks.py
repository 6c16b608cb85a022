"""Writers for the run's outputs.

Outputs are folders of part files written by the executors. Every writer
replaces what an earlier run left at the same path, so a run without alerts
leaves empty alert outputs rather than stale ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_csv(df: DataFrame, path: str) -> None:
    """Headered CSV, written even when the table is empty.

    Text is written exactly: Spark's CSV writer would otherwise trim leading
    and trailing spaces, and region names such as ' Northvale' are distinct
    values here.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def with_iso_dates(df: DataFrame) -> DataFrame:
    """Date columns rendered as yyyy-MM-dd text."""
    return df.select(*[
        F.date_format(F.col(name), "yyyy-MM-dd").alias(name) if dtype == "date" else F.col(name)
        for name, dtype in df.dtypes
    ])


def write_json_records(df: DataFrame, path: str) -> None:
    """JSON Lines records with dates as yyyy-MM-dd text; an empty table gives an empty folder."""
    with_iso_dates(df).write.mode("overwrite").option("ignoreNullFields", False).json(path)


def write_table(df: DataFrame, path: str) -> None:
    """A Parquet table, replacing the previous one."""
    df.write.mode("overwrite").parquet(path)
