"""Counts of valid events per term, region and time bucket.

Each is one hash aggregation with a map-side partial step, so a hot term
collapses to one row per input partition before the shuffle; no salting
is needed. They serve static tables and streams alike. Events whose term
is null are dropped first (see :func:`searchlens.operators.messages.valid_searches`,
which keeps the message decoding to one pass).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.functions.labels import share_pct
from searchlens.functions.text import trim_space
from searchlens.functions.time import date_utc, hour_start_utc, parse_event_time
from searchlens.operators.messages import keep_where, valid_searches, with_time_bucket


def _count() -> Column:
    return F.count(F.lit(1)).alias("count")


def search_counts(events: DataFrame) -> DataFrame:
    """Valid events per exact term (nothing is normalised)."""
    return valid_searches(events).groupBy("search").agg(_count())


def region_counts(events: DataFrame) -> DataFrame:
    """Valid events per region; a null region is a group of its own."""
    return valid_searches(events).groupBy("region").agg(_count())


def time_counts(events: DataFrame, time: Column | str | None = None) -> DataFrame:
    """Valid events per UTC (date, hour) bucket of ``time`` (processing clock by default)."""
    return with_time_bucket(valid_searches(events), time).groupBy("date", "hour").agg(_count())


def clean_terms(events: DataFrame) -> DataFrame:
    """Trim surrounding white space from terms and reject blank or null ones."""
    trimmed = events.withColumn("search", trim_space(F.col("search")))
    return keep_where(trimmed, F.col("search") != "")


def clean_term_counts(events: DataFrame) -> DataFrame:
    """Counts per trimmed term over valid events whose trimmed term is not blank."""
    return search_counts(clean_terms(valid_searches(events)))


def event_hour_counts(events: DataFrame) -> DataFrame:
    """Valid events per UTC hour of their own event time; unparsable times form a null hour."""
    event_hour = hour_start_utc(parse_event_time(F.col("timestamp"))).alias("event_hour")
    return valid_searches(events).groupBy(event_hour).agg(_count())


def arrival_hour_counts(events: DataFrame) -> DataFrame:
    """Valid events per UTC hour of their arrival."""
    return valid_searches(events).groupBy(hour_start_utc(F.col("ingest_ts")).alias("hour_start")).agg(_count())


def event_date_counts(events: DataFrame) -> DataFrame:
    """Valid events per UTC date of their own event time; unparsable times form a null date."""
    event_date = date_utc(parse_event_time(F.col("timestamp"))).alias("event_date")
    return valid_searches(events).groupBy(event_date).agg(_count())


def lateness_by_day(events: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC arrival date: how late valid events reach the topic.

    ``valid_events``: valid events that arrived that day; ``late_events``:
    those sent more than ``late_after_seconds`` before their arrival;
    ``ahead_events``: those stamped after their arrival (clock skew);
    ``untimed_events``: those without a readable send time;
    ``late_share_pct``: late events as a share of valid ones, half up to
    one decimal; ``max_delay_seconds``: the largest arrival delay, whole
    seconds rounded down. The figures size a watermark before a count is
    moved to event time. One aggregation over the arrival date, so each
    input partition sends one row per day.
    """
    sent = parse_event_time(F.col("timestamp"))
    delay_us = F.unix_micros(F.col("ingest_ts")) - F.unix_micros(sent)
    per_day = valid_searches(events).groupBy(date_utc(F.col("ingest_ts")).alias("date")).agg(
        F.count(F.lit(1)).alias("valid_events"),
        F.count(F.when(delay_us > F.lit(late_after_seconds * 1_000_000), 1)).alias("late_events"),
        F.count(F.when(delay_us < 0, 1)).alias("ahead_events"),
        F.count(F.when(sent.isNull(), 1)).alias("untimed_events"),
        F.max(delay_us).alias("_max_delay_us"),
    )
    return per_day.select(
        "date",
        "valid_events",
        "late_events",
        "ahead_events",
        "untimed_events",
        share_pct(F.col("late_events"), F.col("valid_events")).alias("late_share_pct"),
        F.floor(F.col("_max_delay_us") / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"),
    )
