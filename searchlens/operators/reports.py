"""Totals, distinct counts, summary figures and the batch report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.operators.rankings import top_k
from searchlens.operators.snapshots import scalar_row, snapshot_total


def totals_by(stats: DataFrame, key: str) -> DataFrame:
    """Counts summed per key as ``total_count``; a null key is a group."""
    return stats.groupBy(key).agg(F.sum("count").cast("long").alias("total_count"))


def all_time_top(snapshot: DataFrame, key: str, limit: int = 10) -> DataFrame:
    """Top keys by total count: key, total_count, rank."""
    top = top_k(totals_by(snapshot, key), key, limit, count_col="total_count")
    return top.select(key, "total_count", F.col("rank").cast("int"))


def total_for_term(snapshot: DataFrame, term: str) -> DataFrame:
    """Total count of one exact term; no row when it is absent."""
    return totals_by(snapshot.where(F.col("search") == F.lit(term)), "search")


def batch_figures(stats: DataFrame) -> DataFrame:
    """One row from one pass over all versions: ``rows``, ``batches`` and ``mean``.

    ``mean`` is the mean count within each batch, then the unweighted mean of those means.
    """
    per_batch = stats.groupBy("batch_id").agg(F.avg("count").alias("_mean"), F.count(F.lit(1)).alias("_rows"))
    return per_batch.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("batches"), F.avg("_mean").alias("mean")
    )


def avg_per_batch(stats: DataFrame) -> DataFrame:
    """``overall_avg``: the unweighted mean of per-batch mean counts; null when empty."""
    return batch_figures(stats).select(F.col("mean").alias("overall_avg"))


def distinct_value(stats: DataFrame, key: str) -> DataFrame:
    """One row, ``value``: number of distinct values of ``key``, null counting as one.

    A two-step aggregation: the distinct keys are found per partition and
    shuffled once, then counted.
    """
    return stats.select(key).distinct().agg(F.count(F.lit(1)).cast("long").alias("value"))


def row_count(stats: DataFrame) -> DataFrame:
    """One row, ``value``: stored rows."""
    return stats.agg(F.count(F.lit(1)).cast("long").alias("value"))


def snapshot_figures(snapshot: DataFrame, total: str, keys: str) -> DataFrame:
    """One row from one pass over a snapshot: the sum of its counts as ``total`` and its rows as ``keys``."""
    return snapshot.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias(total), F.count(F.lit(1)).cast("long").alias(keys)
    )


def summary(search_snap: DataFrame, region_snap: DataFrame) -> DataFrame:
    """Headline figures: total searches, unique terms, unique regions, is_active."""
    row = scalar_row(
        {
            ("total_searches", "unique_terms"): snapshot_figures(search_snap, "total_searches", "unique_terms"),
            "unique_regions": row_count(region_snap),
        }
    )
    return row.withColumn("is_active", F.col("total_searches") > 0)


def batch_overview(
    search_stats: DataFrame, region_stats: DataFrame, search_snap: DataFrame, region_snap: DataFrame
) -> DataFrame:
    """The batch job's scalar figures as one row.

    Row counts, distinct counts, batch count and the average read the stores
    as stored (every version); the totals read the newest snapshots.
    """
    figures = batch_figures(search_stats).toDF("search_rows", "batch_count", "overall_avg")
    row = scalar_row(
        {
            ("search_rows", "batch_count", "overall_avg"): figures,
            "region_rows": row_count(region_stats),
            "unique_terms": distinct_value(search_stats, "search"),
            "unique_regions": distinct_value(region_stats, "region"),
            "search_total": snapshot_total(search_snap),
            "region_total": snapshot_total(region_snap),
        },
        doubles=("overall_avg",),
    )
    return row.select(
        "search_rows",
        "region_rows",
        "unique_terms",
        "unique_regions",
        "search_total",
        "region_total",
        "batch_count",
        "overall_avg",
    )


def grand_total(search_snap: DataFrame, region_snap: DataFrame) -> DataFrame:
    """Sum of counts in the newest term and region snapshots (0 when empty)."""
    return scalar_row({"search_total": snapshot_total(search_snap), "region_total": snapshot_total(region_snap)})


def record_count(search_stats: DataFrame, region_stats: DataFrame) -> DataFrame:
    """Stored rows of both stores, every version and repeat included."""
    return scalar_row({"search_rows": row_count(search_stats), "region_rows": row_count(region_stats)})


REPORT_TYPES = {"search": "all_time_top_searches", "region": "all_time_top_regions"}


def tag_report(top: DataFrame, key: str, generated_at: Column | None = None) -> DataFrame:
    """Report rows of one kind: both key columns (the other null), type and run time."""
    blank = F.lit(None).cast("string")
    stamp = F.current_timestamp() if generated_at is None else generated_at
    return top.select(
        (F.col(key) if key == "search" else blank).alias("search"),
        (F.col(key) if key == "region" else blank).alias("region"),
        F.col("total_count"),
        F.lit(REPORT_TYPES[key]).alias("report_type"),
        stamp.alias("generated_at"),
    )


def batch_report(
    search_snap: DataFrame, region_snap: DataFrame, limit: int = 10, generated_at: Column | None = None
) -> DataFrame:
    """Top terms and top regions by total count in one table, tagged by report type."""
    stamp = F.current_timestamp() if generated_at is None else generated_at
    terms = tag_report(all_time_top(search_snap, "search", limit), "search", stamp)
    regions = tag_report(all_time_top(region_snap, "region", limit), "region", stamp)
    return terms.unionByName(regions)
