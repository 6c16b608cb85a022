"""How low moisture alerts change as more readings arrive, step by step.

The input are partial sums of soil readings, each with the step in which it
arrived. A farm-day's mean after a step covers all its readings up to then, so
it holds from one step with new readings for the day to the next. Only days
that are dry in some version are carried on, and only for the steps in which
their farm got readings.

Alerts before and after a step are compared per farm. The alerts of one version
never overlap, so two versions match where they share a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrapulse.config import DEFAULT_RULES, AlertRules
from terrapulse.functions.stats import mean_from_sum, round2
from terrapulse.operators import streaks

_SPANS = "array<struct<start_date: date, end_date: date, severity: string>>"
REVISIONS = "batch_start date, farm_id string, change string, start_date date, end_date date, severity string"


def alert_versions(soil: DataFrame, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """Alerts of each farm after each step in which it got soil readings: farm_id, step, alerts (possibly none).

    soil has farm_id, region, crop_type, date, step, _sum and reading_value_count.
    """
    steps = soil.groupBy("farm_id").agg(F.sort_array(F.collect_set("step")).alias("steps"))
    by_day = soil.groupBy("farm_id", "region", "crop_type", "date", "step").agg(
        F.sum("_sum").alias("total"), F.sum("reading_value_count").alias("n")
    )
    in_order = Window.partitionBy("farm_id", "date").orderBy("step")
    mean = mean_from_sum(F.sum("total").over(in_order), F.sum("n").over(in_order))
    dry = by_day.select(
        "farm_id", "region", "crop_type", "date", round2(mean).alias("reading_value_mean"),
        F.col("step").alias("since"), F.lead("step").over(in_order).alias("until"),
    ).where(F.col("reading_value_mean") < F.lit(float(rules.low)))
    holds = F.filter("steps", lambda s: (s >= F.col("since")) & (F.col("until").isNull() | (s < F.col("until"))))
    days = dry.join(steps, "farm_id").withColumn("step", F.explode(holds)).drop("steps", "since", "until")

    runs = streaks.min_streak_length(streaks.streak_stats(days, by=("step",)), rules.days)
    alerts = streaks.grade_alerts(runs, rules.critical, by=("step",))
    spans = F.collect_list(F.struct("start_date", "end_date", "severity")).alias("alerts")
    found = alerts.groupBy("farm_id", "step").agg(spans)
    every = steps.select("farm_id", F.explode("steps").alias("step"))
    none = F.array().cast(_SPANS)
    return every.join(found, ["farm_id", "step"], "left").select("farm_id", "step", F.coalesce("alerts", none).alias("alerts"))


def _shared_days(a: Column, b: Column) -> Column:
    """Days that two spans have in common; zero or less if none."""
    return F.datediff(F.least(a["end_date"], b["end_date"]), F.greatest(a["start_date"], b["start_date"])) + 1


def alert_revisions(versions: DataFrame) -> DataFrame:
    """What each step changes: batch_start (the step), farm_id, change and the span and severity of the alert.

    A new alert is 'added' if it shares no day with an old one, 'extended' if it
    does and has a day in no old one, and 'regraded' if its severity differs from
    that of an old alert it shares a day with. An old alert is 'withdrawn' if it
    shares no day with a new one, 'split' if it does with several, and
    'shortened' if it does with one only, which lacks one of its days. Several
    changes may apply to one alert.
    """
    before = F.coalesce(F.lag("alerts").over(Window.partitionBy("farm_id").orderBy("step")), F.array().cast(_SPANS))
    both = versions.withColumn("old", before)
    sides = F.array(
        F.struct(F.lit(True).alias("is_new"), F.col("alerts").alias("own"), F.col("old").alias("others")),
        F.struct(F.lit(False).alias("is_new"), F.col("old").alias("own"), F.col("alerts").alias("others")),
    )
    each = both.select("farm_id", "step", F.inline(sides)).select("farm_id", "step", "is_new", "others", F.explode("own").alias("a"))
    a = F.col("a")
    each = each.withColumn("met", F.filter("others", lambda o: _shared_days(a, o) > 0))
    met, is_new = F.size("met"), F.col("is_new")
    length = F.datediff(a["end_date"], a["start_date"]) + 1
    lacking = F.aggregate("met", F.lit(0), lambda days, o: days + _shared_days(a, o)) < length
    changes = F.array_compact(F.array(
        F.when(is_new & (met == 0), "added"),
        F.when(is_new & (met > 0) & lacking, "extended"),
        F.when(is_new & F.exists("met", lambda o: o["severity"] != a["severity"]), "regraded"),
        F.when(~is_new & (met == 0), "withdrawn"),
        F.when(~is_new & (met > 1), "split"),
        F.when(~is_new & (met == 1) & lacking, "shortened"),
    ))
    return each.select(
        F.col("step").alias("batch_start"), "farm_id", F.explode(changes).alias("change"), "a.start_date", "a.end_date", "a.severity"
    )
