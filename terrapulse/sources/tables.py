"""Scans of the raw landed tables.

The raw tables keep every text cell exactly as it landed. A scan checks that
the required columns exist, turns missing-value tokens into nulls and keeps
each line's file position (src_file, src_line), which defines "file order"
for first-row-wins deduplication. Only the requested columns are selected,
so Parquet reads prune everything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.config import FARM_COLUMNS, POSITION_COLUMNS, READING_COLUMNS
from terrapulse.functions.parsing import null_tokens


class MissingColumnsError(ValueError):
    """A source lacks columns that the job needs."""


def require_columns(df: DataFrame, columns, source: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{source} lacks required columns: {', '.join(missing)}")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether a path on any Hadoop-supported file system is a folder."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at a path on any Hadoop-supported file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that a job keeps at path; no rows where nothing, or nothing but empty writes, is there yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _null_text_columns(df: DataFrame, text_columns) -> list:
    return [null_tokens(F.col(c)).alias(c) for c in text_columns]


def scan_farms(farms: DataFrame) -> DataFrame:
    """Raw farm registry lines with null tokens nulled; one row per input row."""
    require_columns(farms, FARM_COLUMNS + POSITION_COLUMNS, "farms")
    cells = [
        _area_as_long(farms).alias(c) if c == "area_hectares" else null_tokens(F.col(c)).alias(c)
        for c in FARM_COLUMNS
    ]
    return farms.select(
        *cells,
        F.col("src_file").cast("string").alias("src_file"),
        F.col("src_line").cast("long").alias("src_line"),
    )


def _area_as_long(farms: DataFrame):
    dtype = dict(farms.dtypes)["area_hectares"]
    if dtype == "string":
        return null_tokens(F.col("area_hectares")).try_cast("long")
    return F.col("area_hectares").cast("long")


def scan_readings(readings: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """Raw sensor reading lines as text with null tokens nulled; one row per input row.

    keep_arrival also keeps ingested_at, the arrival time of the line, which is
    not part of the landed file but orders streams and lateness figures.
    """
    require_columns(readings, READING_COLUMNS + POSITION_COLUMNS, "sensor_readings")
    extra = []
    if keep_arrival:
        require_columns(readings, ("ingested_at",), "sensor_readings")
        extra = [F.col("ingested_at").cast("timestamp_ntz").alias("ingested_at")]
    return readings.select(
        *_null_text_columns(readings, READING_COLUMNS),
        F.col("src_file").cast("string").alias("src_file"),
        F.col("src_line").cast("long").alias("src_line"),
        *extra,
    )


def load_farms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_farms(read_table(spark, tables_dir, "farms"))


def load_readings(spark: SparkSession, tables_dir: str, keep_arrival: bool = False) -> DataFrame:
    return scan_readings(read_table(spark, tables_dir, "sensor_readings"), keep_arrival)


def load_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = read_table(spark, tables_dir, "landing_files")
    require_columns(df, ("file_name", "dataset", "landed_at", "header", "byte_size"), "landing_files")
    return df.select(
        "file_name", "dataset", F.col("landed_at").cast("timestamp_ntz").alias("landed_at"),
        "header", "byte_size",
    )
