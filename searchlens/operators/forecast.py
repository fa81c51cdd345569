"""Forecast of the next day's searches, hour by hour.

Each hour of the day has its own level, smoothed exponentially from day to day.
How fast levels follow the latest day is decided anew for every day, by the
errors made on the days before it; the fastest rate repeats the day before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RATES = (0.1, 0.2, 0.35, 0.6, 1.0)
TESTED_DAYS = 7
LEAST_DAYS = 14
_HOUR = 3600


def _day_blocks(hourly: DataFrame) -> DataFrame:
    """(slot, first_hour, days, counts): for each hour of a 24-hour block, its counts in order of days.

    Blocks are counted back from the last hour, which is still filling and left
    out. Hours without a row count 0.
    """
    seconds = F.unix_seconds("hour_start")
    span = hourly.agg(F.min(seconds).alias("low"), F.max(seconds).alias("end")).select(
        "end", F.floor((F.col("end") - F.col("low")) / (24 * _HOUR)).alias("days")
    )
    hours = span.where(F.col("days") >= LEAST_DAYS).select(
        "days", F.explode(F.sequence(F.col("end") - F.col("days") * 24 * _HOUR, F.col("end") - _HOUR, F.lit(_HOUR))).alias("at"), "end"
    )
    filled = hours.join(hourly.select(seconds.alias("at"), "count"), "at", "left")
    slot = F.pmod((F.col("at") - F.col("end")) / _HOUR, F.lit(24)).cast("int")
    return filled.groupBy(slot.alias("slot"), "days").agg(
        F.min("at").alias("first_hour"),
        F.array_sort(F.collect_list(F.struct("at", F.coalesce("count", F.lit(0)).alias("count"))))["count"].alias("counts"),
    )


def _levels(counts: Column, rate: float) -> Column:
    """The forecast for the second and every later day, and for the day after the last."""

    def follow(levels: Column, count: Column) -> Column:
        last = F.element_at(levels, -1)
        return F.concat(levels, F.array(last + rate * (count - last)))

    start = F.array(F.get(counts, F.lit(0)).cast("double"))
    return F.aggregate(F.slice(counts, F.lit(2), F.size(counts)), start, follow)


def hourly_forecast(hourly: DataFrame) -> DataFrame:
    """The last seven days with their forecasts and errors, and the forecast of the 24 hours after them.

    ``hourly`` has ``hour_start`` and ``count``. A forecast depends only on
    counts before its own day. Under 14 whole days there are no rows.
    """
    rates = F.array(*[F.struct(F.lit(r).alias("rate"), _levels(F.col("counts"), r).alias("levels")) for r in RATES])
    by_rate = _day_blocks(hourly).select("slot", "days", "first_hour", "counts", F.inline(rates))
    # Day 0 has no forecast; the day after the last has no count.
    daily = by_rate.select("slot", "days", "first_hour", "counts", "rate", F.posexplode("levels").alias("before", "forecast"))
    daily = daily.withColumn("day", F.col("before") + 1).withColumn("count", F.get("counts", "day")).drop("counts", "before")

    so_far = Window.partitionBy("rate").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    errors = daily.groupBy("rate", "day").agg(F.sum(F.abs(F.col("forecast") - F.col("count"))).alias("error"))
    past = errors.withColumn("past", F.sum("error").over(so_far))
    chosen = past.groupBy("day").agg(F.min(F.struct("past", "rate"))["rate"].alias("rate"))
    return (
        daily.where(F.col("day") >= F.col("days") - TESTED_DAYS)
        .join(chosen, ["day", "rate"])
        .select(
            F.timestamp_seconds(F.col("first_hour") + F.col("day") * 24 * _HOUR).alias("hour_start"),
            "count",
            "forecast",
            (F.col("forecast") - F.col("count")).alias("error"),
        )
    )
