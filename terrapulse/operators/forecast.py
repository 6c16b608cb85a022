"""Forecasts of daily soil moisture, learned anew for every day from the days before it.

The model says how far moisture moves from the farm's latest day, given how far
the two days before it lay from that one: a linear regression over all farms.
For each date it is fitted on earlier dates only. That takes no fit per day over
all data: the sums that the regression needs are added up per date once, and
running totals over the dates give every day's model.

Moisture is a percentage, so values beyond 0 to 100 (sensor glitches) are moved
to the nearest end before they count. Steps are cut at MOST_STEP, and days that
jump further (a dry spell begins or ends) are left out of the fit: they are no
part of what is usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Days at the end of the table that are forecast.
BACKTEST_DAYS = 30
MOST_STEP = 5.0
FARTHEST_JUMP = 1.5 * MOST_STEP
#: The middle of the scale, for a day without any earlier one.
UNKNOWN = 50.0
_TERMS = ("one", "x1", "x2", "y", "x1x1", "x1x2", "x2x2", "x1y", "x2y")


def forecast_rows(daily_soil: DataFrame, backtest_days: int = BACKTEST_DAYS) -> DataFrame:
    """Soil days and, for farms with one in the last backtest_days, the day after the latest date: farm_id, date, actual, asked."""
    end = daily_soil.agg(F.max("date").alias("end"))
    days = daily_soil.select("farm_id", "date", F.col("reading_value_mean").alias("actual")).crossJoin(F.broadcast(end))
    days = days.withColumn("asked", F.datediff("end", "date") < backtest_days)
    tomorrow = days.where("asked").select("farm_id", F.date_add("end", 1).alias("date"), F.lit(None).cast("double").alias("actual"), "asked")
    return days.drop("end").union(tomorrow.distinct())


def _cut(value: F.Column, low: float, high: float) -> F.Column:
    """The value, moved to the nearest end of a range if it lies beyond; null stays null."""
    return F.when(value.isNotNull(), F.greatest(F.least(value, F.lit(high)), F.lit(low)))


def _step(value: F.Column) -> F.Column:
    """A difference cut to the range of usual steps; none is no step."""
    return F.coalesce(_cut(value, -MOST_STEP, MOST_STEP), F.lit(0.0))


def moisture_forecast(daily_soil: DataFrame, backtest_days: int = BACKTEST_DAYS) -> DataFrame:
    """Actual and forecast soil moisture of every farm-day in the last backtest_days, and a forecast for the day after.

    A farm's first day is forecast as the mean of all farms so far.
    """
    by_farm = Window.partitionBy("farm_id").orderBy("date")
    rows = forecast_rows(daily_soil, backtest_days).withColumn("level", _cut(F.col("actual"), 0.0, 100.0))
    rows = rows.withColumn("last", F.lag("level").over(by_farm))
    rows = rows.withColumn("x1", _step(F.lag("level", 2).over(by_farm) - F.col("last"))).withColumn("x2", _step(F.lag("level", 3).over(by_farm) - F.col("last")))

    jump = F.col("level") - F.col("last")
    usual = F.when(F.abs(jump) <= FARTHEST_JUMP, _cut(jump, -MOST_STEP, MOST_STEP))
    learned = rows.select("date", "level", usual.alias("y"), "x1", "x2").withColumn("one", F.lit(1.0))
    products = {t: F.col(t) if t in ("one", "y", "x1", "x2") else F.col(t[:2]) * F.col(t[2:]) for t in _TERMS}
    per_day = learned.groupBy("date").agg(
        F.sum("level").alias("levels"), F.count("level").alias("days"),
        *(F.coalesce(F.sum(F.when(F.col("y").isNotNull(), c)), F.lit(0.0)).alias(t) for t, c in products.items()),
    )
    # One row per calendar day, so this window stays small whatever the number of farms.
    earlier = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    sums = per_day.select("date", *(F.sum(c).over(earlier).alias(c) for c in ("levels", "days", *_TERMS)))

    def spread(a: str, b: str) -> F.Column:
        """Sum of products of two columns' distances from their means."""
        return F.col(a + b) - F.col(a) * F.col(b) / F.col("one")

    fitted = sums.where("one > 0").select("date", "one", *(F.col(c).alias(f"s_{c}") for c in ("x1", "x2", "y")), *(
        spread(a, b).alias(f"{a}_{b}") for a, b in (("x1", "x1"), ("x1", "x2"), ("x2", "x2"), ("x1", "y"), ("x2", "y"))
    )).withColumn("det", F.expr("x1_x1 * x2_x2 - x1_x2 * x1_x2"))
    # Too few different days to tell the two steps apart: no slope.
    enough = F.expr("det > 1e-9 * x1_x1 * x2_x2")
    fitted = fitted.withColumn("b1", F.when(enough, F.expr("(x1_y * x2_x2 - x2_y * x1_x2) / det")).otherwise(0.0))
    fitted = fitted.withColumn("b2", F.when(enough, F.expr("(x2_y * x1_x1 - x1_y * x1_x2) / det")).otherwise(0.0))
    models = sums.select("date", F.when(F.col("days") > 0, F.col("levels") / F.col("days")).alias("usual")).join(
        fitted.select("date", "b1", "b2", F.expr("(s_y - b1 * s_x1 - b2 * s_x2) / one").alias("b0")), "date", "left")
    moved = F.coalesce(F.expr("b0 + b1 * x1 + b2 * x2"), F.lit(0.0))
    forecast = F.coalesce(_cut(F.col("last") + moved, 0.0, 100.0), "usual", F.lit(UNKNOWN))
    return rows.where("asked").join(models, "date").select("farm_id", "date", "actual", forecast.alias("forecast"))
