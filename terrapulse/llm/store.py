"""Intermediate tables on the cluster's shared storage, which cut a job's lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from terrapulse.session import fresh_state_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of df, written once below spark.checkpoint.dir and read back.

    Later steps read the table instead of working the rows out again, also
    after an executor is lost. The folder is new and goes when the session
    that made it ends.
    """
    spark = df.sparkSession
    path = fresh_state_dir(spark, purpose)
    df.write.parquet(path)
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
