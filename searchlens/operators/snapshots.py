"""Reading snapshot tables: newest version, replay removal, version audit.

A snapshot table holds full cumulative versions, one per batch_id. Replayed
writes repeat rows, so the newest snapshot keeps, per key, the largest
count stored in the newest batch. Versions are never summed: counts are
running totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.functions.time import parse_iso_instant


def newest_version(stats: DataFrame) -> DataFrame:
    """Rows of the largest batch_id.

    The maximum is a scalar subquery: Spark runs its partial aggregation
    once, then filters the scan with the single value.
    """
    return stats.where(F.col("batch_id") == stats.agg(F.max("batch_id")).scalar())


def newest_snapshot(stats: DataFrame, *keys: str) -> DataFrame:
    """One row per key of the newest version with its largest stored count.

    Columns: the keys, ``count`` and ``batch_id``. A null key is a key.
    """
    # Grouped by the keys alone, so that a later grouping by them needs no second shuffle.
    newest = newest_version(stats).groupBy(*keys).agg(F.max("count").alias("count"), F.max("batch_id").alias("batch_id"))
    return newest.select(*keys, "count", "batch_id")


def newest_written(stats: DataFrame, key: str = "search") -> DataFrame:
    """The newest snapshot with ``written_at``, the instant (read from ``updated_at``) of each key's last write."""
    written = F.max(parse_iso_instant(F.col("updated_at"))).alias("written_at")
    newest = newest_version(stats).groupBy(key).agg(F.max("count").alias("count"), F.max("batch_id").alias("batch_id"), written)
    return newest.select(key, "count", "batch_id", "written_at")


def with_time_keys(time_stats: DataFrame) -> DataFrame:
    """time_stats with ``date`` read from 'yyyy-MM-dd' text into a date."""
    return time_stats.withColumn("date", F.try_to_date(F.col("date"), "yyyy-MM-dd"))


def newest_time_snapshot(time_stats: DataFrame) -> DataFrame:
    """The newest hourly series: one row per (date, hour) with its largest count."""
    return newest_snapshot(with_time_keys(time_stats), "date", "hour")


def deduplicated_versions(stats: DataFrame, key: str) -> DataFrame:
    """Every version, one row per (key, batch_id) with its largest stored count."""
    return stats.groupBy(key, "batch_id").agg(F.max("count").alias("count"))


def snapshot_versions(stats: DataFrame, key: str = "search") -> DataFrame:
    """Audit of a versioned store, one row per batch_id.

    rows: stored rows; keys: distinct key values; total: sum of count over
    distinct (key, count) pairs; copies: the most rows sharing one key;
    first_written, last_written: range of the parsed write instants.
    Three aggregation levels, each with map-side partial aggregation.
    """
    stamped = stats.withColumn("_written", parse_iso_instant(F.col("updated_at")))
    pairs = stamped.groupBy("batch_id", key, "count").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_written").alias("_first"), F.max("_written").alias("_last")
    )
    per_key = pairs.groupBy("batch_id", key).agg(
        F.sum("_n").alias("_copies"),
        F.sum("count").alias("_total"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
    )
    return per_key.groupBy("batch_id").agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.count(F.col(key)).cast("long").alias("keys"),
        F.sum("_total").cast("long").alias("total"),
        F.max("_copies").cast("long").alias("copies"),
        F.min("_first").alias("first_written"),
        F.max("_last").alias("last_written"),
    )


def snapshot_total(snapshot: DataFrame) -> DataFrame:
    """One row, ``value``: sum of count over a snapshot, 0 when it is empty."""
    return snapshot.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("value"))


def scalar_row(parts: dict[str | tuple[str, ...], DataFrame], doubles: tuple[str, ...] = ()) -> DataFrame:
    """Put several one-row aggregates side by side.

    A part is named by its figure, in column ``value``, or by a tuple of
    columns if it has several. The parts are stacked with a union and folded
    by one tiny aggregation, so no join is needed; each part keeps its own
    partial aggregation.
    Names in ``doubles`` come out as double, the rest as bigint.
    """
    tall = None
    names = []
    for key, part in parts.items():
        figures = {key: "value"} if isinstance(key, str) else {name: name for name in key}
        names += figures
        rows = [
            F.struct(
                F.lit(name).alias("_metric"),
                F.col(column).cast("long").alias("_long"),
                F.col(column).cast("double").alias("_double"),
            )
            for name, column in figures.items()
        ]
        piece = part.select(F.inline(F.array(*rows)))
        tall = piece if tall is None else tall.unionByName(piece)
    return tall.agg(
        *[
            F.max(F.when(F.col("_metric") == name, F.col("_double" if name in doubles else "_long"))).alias(name)
            for name in names
        ]
    )


def snapshot_agreement(search_snap: DataFrame, region_snap: DataFrame, time_snap: DataFrame) -> DataFrame:
    """Whether the newest term, region and hour snapshots count the same searches."""
    totals = scalar_row(
        {
            "search_total": snapshot_total(search_snap),
            "region_total": snapshot_total(region_snap),
            "time_total": snapshot_total(time_snap),
        }
    )
    return totals.withColumn(
        "agree",
        (F.col("search_total") == F.col("region_total")) & (F.col("region_total") == F.col("time_total")),
    )


def pruned(stats: DataFrame, keep: int, *keys: str) -> DataFrame:
    """The versions with the ``keep`` largest batch ids, one row per key with its largest stored count.

    Of equal counts the last written row stays. Columns stay as they are, and
    pruning the result again changes nothing.
    """
    if keep < 1:
        raise ValueError(f"keep must be at least 1, got {keep}")
    oldest = stats.select("batch_id").distinct().orderBy(F.col("batch_id").desc()).limit(keep).agg(F.min("batch_id"))
    best = F.max(F.struct("count", "updated_at", "doc_id")).alias("_best")
    rows = stats.where(F.col("batch_id") >= oldest.scalar()).groupBy("batch_id", *keys).agg(best)
    return rows.select("batch_id", *keys, "_best.*").select(stats.columns)


def pruning_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per batch id of ``before``: whether ``after`` still has it, and its rows in both."""

    def rows(stats: DataFrame, name: str) -> DataFrame:
        return stats.groupBy("batch_id").agg(F.count(F.lit(1)).alias(name))

    both = rows(before, "rows_before").join(rows(after, "rows_after"), "batch_id", "left")
    return both.select(
        "batch_id", F.col("rows_after").isNotNull().alias("kept"), "rows_before", F.coalesce("rows_after", F.lit(0)).alias("rows_after")
    )


def count_differences(stored: DataFrame, recounted: DataFrame) -> DataFrame:
    """The (store, key) pairs whose ``count`` differs between the two, a missing side being 0.

    The sides are stacked and summed by key, which needs no join and treats the
    null key as a key.
    """
    zero = F.lit(0).cast("long")
    sides = stored.select("store", "key", F.col("count").alias("stored"), zero.alias("recounted")).union(
        recounted.select("store", "key", zero, "count")
    )
    summed = sides.groupBy("store", "key").agg(F.sum("stored").alias("stored"), F.sum("recounted").alias("recounted"))
    return summed.withColumn("difference", F.col("stored") - F.col("recounted")).where("difference != 0")
