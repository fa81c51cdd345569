"""What shoppers want now: rising terms, regional favourites and unusual hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens.functions.time import hour_start_utc
from searchlens.operators.messages import valid_searches
from searchlens.operators.rankings import check_limit, count_order, top_k

_HOUR = 3600
_DAY_MICROS = 24 * _HOUR * 1_000_000


def _days_before(time: Column, days: int) -> Column:
    """``days`` times 24 hours earlier; an interval would follow the session zone's summer time."""
    return F.timestamp_micros(F.unix_micros(time) - F.lit(days * _DAY_MICROS))


def last_two_days(messages: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Messages of the 48 hours up to ``as_of``, by default the newest arrival, with ``is_recent`` for the later 24.

    Each 24 hours exclude their first instant and include their last. The bounds
    are single values compared with the stored column, so the scan can skip row
    groups before any message is decoded.
    """

    def start(days: int) -> Column:
        return messages.agg(_days_before(F.max("ingest_ts"), days)).scalar() if as_of is None else _days_before(as_of, days)

    time = F.col("ingest_ts")
    recent = messages if as_of is None else messages.where(time <= as_of)
    return recent.where(time > start(2)).withColumn("is_recent", time > start(1))


def rising_terms(events: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` terms that grew most between the two days of events marked by ``is_recent``."""
    counted = valid_searches(events).groupBy("search").agg(
        F.count_if("is_recent").alias("recent"), F.count_if(~F.col("is_recent")).alias("previous")
    )
    grown = counted.withColumn("growth", F.col("recent") - F.col("previous")).where("growth > 0")
    return top_k(grown, "search", limit, "growth").select(
        F.col("rank").cast("int"), "search", "recent", "previous", "growth"
    )


def top_terms_by_region(events: DataFrame, limit: int = 10) -> DataFrame:
    """Each region's ``limit`` most-searched terms with their share of all its searches.

    The null region is a region. The region's total comes from the same counts
    by aggregation, so that no task has to hold all terms of a busy region, and
    the ranking keeps ``limit`` terms per region before it shuffles.
    """
    counted = valid_searches(events).groupBy("region", "search").agg(F.count(F.lit(1)).alias("count"))
    totals = counted.groupBy(F.col("region").alias("_region")).agg(F.sum("count").alias("_total"))
    order = Window.partitionBy("region").orderBy(*count_order("search"))
    top = counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= check_limit(limit))
    return top.join(totals, F.col("region").eqNullSafe(F.col("_region"))).select(
        "region", "rank", "search", "count", (F.lit(100.0) * F.col("count") / F.col("_total")).alias("share_pct")
    )


def arrival_hour_counts(events: DataFrame) -> DataFrame:
    """Valid events per UTC hour of arrival, as (hour_start, count)."""
    return valid_searches(events).groupBy(hour_start_utc(F.col("ingest_ts")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("count")
    )


def traffic_alerts(hourly: DataFrame, factor: float = 2.0) -> DataFrame:
    """Each hour's count beside the usual one: the mean of the same hour on the seven days before.

    ``alert`` is 'high' above ``factor`` times the usual count, 'low' below the
    usual count divided by it, else 'none'. Hours without events count 0. The
    newest hour is still filling and is left out, and so are hours without
    seven full days before them. All work is on one row per hour.
    """
    if factor < 1:
        raise ValueError(f"factor must be at least 1, got {factor}")
    # An hour also stands for the empty ones behind it; the newest has no next one and falls out.
    following = F.lead("at").over(Window.orderBy("at"))
    spans = hourly.select(F.unix_seconds("hour_start").alias("at"), "count").withColumn("next", following).where("next > at")
    hours = F.explode(F.sequence("at", F.col("next") - _HOUR, F.lit(_HOUR).cast("long")))
    filled = spans.select(hours.alias("hour"), "at", "count").select(
        F.col("hour").alias("at"), F.when(F.col("hour") == F.col("at"), F.col("count")).otherwise(0).alias("count")
    )
    week = Window.partitionBy(F.pmod("at", F.lit(24 * _HOUR))).orderBy("at").rowsBetween(-7, -1)
    compared = filled.withColumns({"usual": F.avg("count").over(week), "_days": F.count("count").over(week)})
    alert = (
        F.when(F.col("count") > F.lit(float(factor)) * F.col("usual"), "high")
        .when(F.col("count") < F.col("usual") / F.lit(float(factor)), "low")
        .otherwise("none")
    )
    return compared.where("_days = 7").select(
        F.timestamp_seconds("at").alias("hour_start"), "count", "usual", alert.alias("alert")
    )
