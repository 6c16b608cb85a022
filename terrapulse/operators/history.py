"""The registered attributes of farms over time, and the ones that held when a reading was taken.

The cleaning rules keep a farm's first registry line for good. Its later lines
are not noise, though: a registry file that lands later says what has changed.
Here every such change starts a version with a span of validity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrapulse.config import READING_COLUMNS

#: Attributes whose changes start a version.
TRACKED = ("region", "crop_type", "area_hectares", "owner_name")
#: A farm with more than one in this many reading lines is dealt out over several tasks.
HOT_SHARE = 1000


def farm_attribute_history(scanned_farms: DataFrame, landing_files: DataFrame) -> DataFrame:
    """One row per version of a farm's attributes, valid from valid_from until just before valid_to.

    A line takes effect when its file landed; lines of files that aren't listed
    are left out, and so are those without a farm_id. Of a farm's lines that took
    effect at the same time the first in file order counts. Nulls equal nulls. The
    last version has no valid_to.
    """
    files = landing_files.select(F.col("file_name").alias("src_file"), F.col("landed_at").alias("valid_from"))
    lines = scanned_farms.where(F.col("farm_id").isNotNull()).join(files, "src_file")
    first = F.min(F.struct("src_file", "src_line", *TRACKED)).alias("line")
    firsts = lines.groupBy("farm_id", "valid_from").agg(first).select("farm_id", "valid_from", *(f"line.{c}" for c in TRACKED))
    in_time = Window.partitionBy("farm_id").orderBy("valid_from")
    now = F.struct(*TRACKED)
    starts = firsts.withColumn("_same", now.eqNullSafe(F.lag(now).over(in_time))).where(~F.col("_same"))
    return starts.select("farm_id", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), *TRACKED)


def task_shares(lines: DataFrame, share: int = HOT_SHARE) -> DataFrame:
    """Farms with more than one in share of all lines, and over how many tasks to deal their readings: farm_id, parts.

    There are fewer than share such farms, whatever the number of lines; the null id counts as one.
    """
    counts = lines.groupBy("farm_id").count()
    total = counts.agg(F.sum("count").alias("total"))
    parts = F.ceil(F.col("count") * share / F.col("total")).cast("int")
    return counts.crossJoin(F.broadcast(total)).select("farm_id", parts.alias("parts")).where("parts > 1")


def readings_with_history(clean_readings: DataFrame, history: DataFrame, shares: DataFrame) -> DataFrame:
    """Every clean reading with the farm attributes that were valid at its time, null where none were.

    Farms named in shares have their readings dealt out over that many tasks, each
    of which gets the farm's versions.
    """
    shares = F.broadcast(shares.select(F.col("farm_id").alias("_hot"), "parts"))

    def with_parts(rows: DataFrame) -> DataFrame:
        return rows.join(shares, rows["farm_id"].eqNullSafe(F.col("_hot")), "left").withColumn("parts", F.coalesce("parts", F.lit(1))).drop("_hot")

    version = F.struct("valid_from", *TRACKED)
    versions = history.groupBy("farm_id").agg(F.sort_array(F.collect_list(version)).alias("versions"))
    versions = with_parts(versions).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    dealt = with_parts(clean_readings).withColumn("part", F.pmod(F.xxhash64("reading_id", "reading_ts"), F.col("parts")).cast("int"))
    started = F.filter("versions", lambda v: v["valid_from"] <= F.col("reading_ts"))
    joined = dealt.join(versions, ["farm_id", "part"], "left").withColumn("_valid", F.try_element_at(started, F.lit(-1)))
    return joined.select(*READING_COLUMNS, *(F.col(f"_valid.{c}").alias(c) for c in ("valid_from", *TRACKED)))
