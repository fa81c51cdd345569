"""Small stored summaries that answer questions about any period without the message log.

Each summary is a sketch per hour, day or region. Sketches merge, so the log is
read once and a period costs one row per hour or day in it.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.functions.time import date_utc, hour_start_utc
from searchlens.operators.messages import with_event_time
from searchlens.operators.rankings import check_limit

# Terms an hourly sketch follows. Counts are then off by at most about 0.02 % of all searches.
TRACKED_TERMS = 10_000
# Size of the delay sketches: ranks are off by about 0.15 %.
DELAY_SKETCH_K = 4000
# 2^14 hashes per region: distinct counts are off by 0.8 % in two of three cases, and exact below that number.
VOCABULARY_LG_SIZE = 14

PERCENTILES = {"p50": 0.50, "p95": 0.95, "p99": 0.99}


def hourly_term_summaries(events: DataFrame, time: str = "ingest_ts") -> DataFrame:
    """(hour_start, events, terms): one frequent-terms sketch per UTC hour of ``time``."""
    return events.groupBy(hour_start_utc(F.col(time)).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("events"),
        F.expr(f"approx_top_k_accumulate(search, {TRACKED_TERMS})").alias("terms"),
    )


def top_terms_of_period(
    summaries: DataFrame, start: datetime.datetime, end: datetime.datetime, limit: int = 20
) -> DataFrame:
    """The ``limit`` most-searched terms of the hours from ``start`` up to, but without, ``end``."""
    limit = check_limit(limit)
    for moment in (start, end):
        if moment.tzinfo is None or moment.timestamp() % 3600:
            raise ValueError("start and end must be whole hours with a time zone")
    period = summaries.where((F.col("hour_start") >= F.lit(start)) & (F.col("hour_start") < F.lit(end)))
    # Grouped, since a task without hours has nothing to combine.
    merged = period.groupBy(F.lit(1)).agg(F.expr(f"approx_top_k_combine(terms, {TRACKED_TERMS})").alias("terms"))
    listed = merged.select(F.inline(F.expr(f"approx_top_k_estimate(terms, {limit})")))
    return listed.select(F.col("item").alias("search"), F.col("count").alias("approx_count"))


def daily_delay_summaries(events: DataFrame) -> DataFrame:
    """(date, events, delays): per UTC date of arrival, a sketch of the seconds from send time to arrival.

    Events without a readable send time are left out.
    """
    timed = with_event_time(events).where("event_ts is not null")
    seconds = (F.unix_micros("ingest_ts") - F.unix_micros("event_ts")) / 1_000_000
    return (
        timed.select(date_utc(F.col("ingest_ts")).alias("date"), seconds.alias("seconds"))
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("events"), F.kll_sketch_agg_double("seconds", DELAY_SKETCH_K).alias("delays"))
    )


def _percentiles(delays: Column) -> list[Column]:
    return [F.kll_sketch_get_quantile_double(delays, F.lit(p)).alias(name) for name, p in PERCENTILES.items()]


def delay_percentiles(summaries: DataFrame, first_day: datetime.date, last_day: datetime.date) -> DataFrame:
    """Delay percentiles of each stored date, and one row with a null date for ``first_day`` to ``last_day``."""
    days = summaries.select("date", "events", *_percentiles(F.col("delays")))
    merged = summaries.where(F.col("date").between(F.lit(first_day), F.lit(last_day))).agg(
        F.coalesce(F.sum("events"), F.lit(0)).alias("events"),
        F.kll_merge_agg_double("delays", DELAY_SKETCH_K).alias("delays"),
    )
    present = F.when(F.col("events") > 0, F.col("delays"))
    return days.union(merged.select(F.lit(None).cast("date").alias("date"), "events", *_percentiles(present)))


def region_vocabularies(events: DataFrame) -> DataFrame:
    """(region, terms): a sketch of the distinct terms searched from each region."""
    # A sketch passes over empty text, which is a term like any other.
    term = F.concat(F.lit("="), F.col("search"))
    return (
        events.where("region is not null")
        .groupBy("region")
        .agg(F.theta_sketch_agg(term, VOCABULARY_LG_SIZE).alias("terms"))
    )


def shared_vocabulary(vocabularies: DataFrame) -> DataFrame:
    """For each pair of regions, about how many distinct terms both and either of them searched for."""
    a = vocabularies.select(F.col("region").alias("region_a"), F.col("terms").alias("a"))
    b = vocabularies.select(F.col("region").alias("region_b"), F.col("terms").alias("b"))
    return a.join(b, F.col("region_a") < F.col("region_b")).select(
        "region_a",
        "region_b",
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).cast("double").alias("shared_terms"),
        F.theta_sketch_estimate(F.theta_union("a", "b", VOCABULARY_LG_SIZE)).cast("double").alias("all_terms"),
    )
