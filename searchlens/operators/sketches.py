"""Approximate figures for vocabularies too large to count exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.functions.time import date_utc
from searchlens.operators.counts import search_counts
from searchlens.operators.messages import valid_searches

# HyperLogLog++ relative standard deviation: 1 %, so a 5 % error is five
# standard deviations away. Registers merge by maximum, so the estimate does
# not depend on partitioning or row order.
DISTINCT_RSD = 0.01


def approx_distinct_terms_per_day(events: DataFrame, time: str = "ingest_ts") -> DataFrame:
    """Estimated distinct exact terms per UTC date of ``time``, for dates with a valid event."""
    return valid_searches(events).groupBy(date_utc(F.col(time)).alias("date")).agg(
        F.approx_count_distinct("search", rsd=DISTINCT_RSD).cast("double").alias("approx_terms")
    )


def heavy_hitters(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Terms holding at least ``share`` of all valid searches, with their counts.

    Counts come from one hash aggregation whose map-side step folds each hot
    term to a row per partition, so they are exact at the cost of one
    shuffle of per-partition distinct terms. The total is the sum of those
    counts, a one-row scalar subquery over the same aggregation, so the
    messages are read and decoded once.
    """
    term_counts = search_counts(events)
    total = term_counts.agg(F.sum("count")).scalar()
    return term_counts.where(F.col("count") >= total * F.lit(share)).select(
        "search", F.col("count").cast("long").alias("approx_count")
    )
