"""Hourly and daily series over the stored hour buckets, with gap filling.

The spines (24 hours, 7 days, 24 hour starts) are generated by Spark from
parameters; the bucket side is filtered to the window before it is joined,
so only the window's rows leave the scan. Both sides hold at most 24 rows,
so the broadcast is bounded by construction.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens.functions.labels import hour_label, turkish_day_label
from searchlens.functions.time import date_utc, hour_start_utc, hour_utc, utc_instant

DEFAULT_AS_OF = "2024-01-30 23:59:59"


def checked_time(text: str) -> str:
    """``text`` if it is 'yyyy-MM-dd HH:mm:ss'; else a ValueError, where Spark would give null."""
    datetime.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    return text


def _as_of_column(as_of: str | Column | None) -> Column:
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, str):
        return utc_instant(checked_time(as_of))
    return as_of


def day_window(as_of: str, days: int = 7) -> tuple[datetime.datetime, datetime.datetime]:
    """UTC instants bounding the ``days`` calendar days that end on the date of ``as_of``.

    Returned as plain values so that a filter on a raw time column becomes a
    literal range the Parquet scan can use to skip row groups.
    """
    moment = datetime.datetime.fromisoformat(as_of).replace(tzinfo=datetime.timezone.utc)
    end = datetime.datetime.combine(moment.date(), datetime.time(), datetime.timezone.utc) + datetime.timedelta(days=1)
    return end - datetime.timedelta(days=days), end


def in_time_range(events: DataFrame, time: str, start: datetime.datetime, end: datetime.datetime) -> DataFrame:
    """Rows whose ``time`` lies in [start, end)."""
    return events.where((F.col(time) >= F.lit(start)) & (F.col(time) < F.lit(end)))


def hourly_totals(series: DataFrame) -> DataFrame:
    """Counts summed per hour of day over all dates; absent hours have no row."""
    return series.groupBy("hour").agg(F.sum("count").cast("long").alias("count"))


def daily_totals(series: DataFrame) -> DataFrame:
    """Counts summed per date; absent dates have no row."""
    return series.groupBy("date").agg(F.sum("count").cast("long").alias("count"))


def hourly_profile(series: DataFrame) -> DataFrame:
    """Exactly 24 rows: each hour of day, 'HH:00', and its total over every date (0 if none)."""
    spark = series.sparkSession
    spine = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    totals = hourly_totals(series.where(F.col("hour").between(0, 23)))
    filled = spine.join(F.broadcast(totals), "hour", "left")
    return filled.select(
        "hour", hour_label(F.col("hour")).alias("label"), F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )


def daily_trend(series: DataFrame, as_of: str | Column | None = None, days: int = 7) -> DataFrame:
    """Exactly ``days`` rows ending on the UTC date of ``as_of``, oldest first, zero-filled, labelled."""
    spark = series.sparkSession
    end = date_utc(_as_of_column(as_of))
    spine = spark.range(1).select(F.explode(F.sequence(F.date_sub(end, days - 1), end)).alias("date"))
    in_window = series.where(F.col("date").between(F.date_sub(end, days - 1), end))
    filled = spine.join(F.broadcast(daily_totals(in_window)), "date", "left")
    return filled.select(
        "date", turkish_day_label(F.col("date")).alias("label"), F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )


def _bucket_start(series: DataFrame) -> Column:
    """Start instant of a (date, hour) bucket, in UTC."""
    return F.timestamp_seconds(F.unix_date(F.col("date")).cast("long") * 86400 + F.col("hour").cast("long") * 3600)


def trailing_hours(series: DataFrame, as_of: str | Column | None = None, hours: int = 24) -> DataFrame:
    """The ``hours`` hourly buckets ending with the hour of ``as_of``, zero-filled."""
    spark = series.sparkSession
    last = hour_start_utc(_as_of_column(as_of))
    first = last - F.make_dt_interval(hours=F.lit(hours - 1))
    spine = spark.range(1).select(
        F.explode(F.sequence(first, last, F.make_dt_interval(hours=F.lit(1)))).alias("_start")
    )
    window_dates = [date_utc(first), date_utc(last)]
    in_window = (
        series.where(F.col("date").between(*window_dates))
        .withColumn("_start", _bucket_start(series))
        .where(F.col("_start").between(first, last))
        .groupBy("_start")
        .agg(F.sum("count").alias("count"))
    )
    filled = spine.join(F.broadcast(in_window), "_start", "left")
    return filled.select(
        date_utc(F.col("_start")).alias("date"),
        hour_utc(F.col("_start")).alias("hour"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def hours_of_date(series: DataFrame, day: str) -> DataFrame:
    """The stored buckets of one date by hour, without gap filling."""
    return series.where(F.col("date") == F.to_date(F.lit(day))).select("date", "hour", "count")


def latest_buckets(series: DataFrame, limit: int | None = 24) -> DataFrame:
    """The newest non-empty buckets, newest first; ``limit=None`` keeps the whole series.

    A bounded ``limit`` runs as an ordered limit, then numbers its ``limit``
    rows. The whole series is numbered without moving it to one task: each
    bucket's rank within its date (a window partitioned by date), plus the
    number of buckets on later dates, taken from a table of one row per date.
    """
    if limit is not None:
        order = [F.col("date").desc(), F.col("hour").desc()]
        top = series.orderBy(*order).limit(limit)
        numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
        return numbered.select("position", "date", "hour", "count")
    per_date = series.groupBy("date").agg(F.count(F.lit(1)).alias("_n"))
    later_dates = Window.orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_date.select(
        F.col("date").alias("_date"), F.coalesce(F.sum("_n").over(later_dates), F.lit(0)).alias("_offset")
    )
    within_date = Window.partitionBy("date").orderBy(F.col("hour").desc())
    joined = series.join(offsets, series["date"].eqNullSafe(offsets["_date"]))
    position = (F.col("_offset") + F.row_number().over(within_date)).cast("long")
    return joined.select(position.alias("position"), "date", "hour", "count")
