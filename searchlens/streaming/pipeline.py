"""The whole streaming job: one decoded stream feeding three snapshot stores, as three queries or one."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from searchlens.operators import counts
from searchlens.operators.messages import decode_messages, valid_searches, with_time_bucket
from searchlens.schemas import REGION_STATS_SCHEMA, SEARCH_STATS_SCHEMA, TERM_REGION_FIELDS, TIME_STATS_SCHEMA
from searchlens.sources.snapshot_store import SnapshotStore
from searchlens.streaming.snapshots import date_as_text, require_same_run, stamp_snapshot, start_snapshot_query


@dataclass(frozen=True)
class PipelineStores:
    """The three snapshot stores of one pipeline under ``root``; ``retain`` as in :class:`SnapshotStore`."""

    spark: SparkSession
    root: str
    retain: int | None = None

    @cached_property
    def search(self) -> SnapshotStore:
        return SnapshotStore(self.spark, self.root, "search_stats", SEARCH_STATS_SCHEMA, self.retain)

    @cached_property
    def region(self) -> SnapshotStore:
        return SnapshotStore(self.spark, self.root, "region_stats", REGION_STATS_SCHEMA, self.retain)

    @cached_property
    def time(self) -> SnapshotStore:
        return SnapshotStore(self.spark, self.root, "time_stats", TIME_STATS_SCHEMA, self.retain)


def _largest_first(key: str) -> list[Column]:
    return [F.col("count").desc(), F.col(key).asc_nulls_last()]


def start_search_query(
    events: DataFrame, stores: PipelineStores, checkpoint: str, trigger: dict | None = None, preview_rows: int = 0
) -> StreamingQuery:
    """Running count per term into the term store (``preview_rows`` prints the top of each batch)."""
    return start_snapshot_query(
        counts.search_counts(events), stores.search, ("search",), f"{checkpoint}/search_stats", trigger,
        preview_rows=preview_rows, preview_order=_largest_first("search"),
    )


def start_region_query(
    events: DataFrame, stores: PipelineStores, checkpoint: str, trigger: dict | None = None, preview_rows: int = 0
) -> StreamingQuery:
    """Running count per region into the region store (``preview_rows`` prints the top of each batch)."""
    return start_snapshot_query(
        counts.region_counts(events), stores.region, ("region",), f"{checkpoint}/region_stats", trigger,
        preview_rows=preview_rows, preview_order=_largest_first("region"),
    )


def start_time_query(
    events: DataFrame,
    stores: PipelineStores,
    checkpoint: str,
    trigger: dict | None = None,
    time: Column | str | None = None,
    preview_rows: int = 0,
) -> StreamingQuery:
    """Running count per (date, hour) into the hourly store.

    ``time`` defaults to the processing clock; pass ``ingest_ts`` so that a
    replay repeats its buckets. Buckets never expire and nothing is late.
    ``preview_rows`` prints the newest buckets of each batch.
    """
    return start_snapshot_query(
        counts.time_counts(events, time),
        stores.time,
        ("date", "hour"),
        f"{checkpoint}/time_stats",
        trigger,
        prepare=date_as_text,
        preview_rows=preview_rows,
        preview_order=[F.col("date").desc(), F.col("hour").desc()],
    )


def start_pipeline(
    raw: DataFrame,
    stores: PipelineStores,
    checkpoint: str,
    trigger: dict | None = None,
    time: Column | str | None = None,
    preview_rows: int = 0,
) -> list[StreamingQuery]:
    """Decode the message stream and fan it out to the three snapshot queries.

    The decoded stream is defined once; each count drops the invalid events
    itself. Each query keeps its own checkpoint folder under ``checkpoint``
    and its own batch ids. Wait on them with
    :func:`searchlens.streaming.snapshots.await_queries`.
    """
    events = decode_messages(raw, keep=("ingest_ts",), fields=TERM_REGION_FIELDS)
    return [
        start_search_query(events, stores, checkpoint, trigger, preview_rows),
        start_region_query(events, stores, checkpoint, trigger, preview_rows),
        start_time_query(events, stores, checkpoint, trigger, time, preview_rows),
    ]


# The grouping sets of the shared query, over the columns (search, region,
# date, hour), with the grouping_id Spark gives each: one bit per column,
# the first column highest, set when the column is not grouped.
SHARED_SETS = {
    "search_stats": (("search",), 0b0111),
    "region_stats": (("region",), 0b1011),
    "time_stats": (("date", "hour"), 0b1100),
}


def shared_counts(events: DataFrame, time: Column | str | None = None) -> DataFrame:
    """Term, region and (date, hour) counts of valid events in one aggregation over grouping sets.

    Rows carry ``grouping``, the grouping_id that tells the three apart (a
    null region and a row of another set both have a null ``region``).
    """
    bucketed = with_time_bucket(valid_searches(events), time)
    sets = [list(keys) for keys, _ in SHARED_SETS.values()]
    return bucketed.groupingSets(sets, "search", "region", "date", "hour").agg(
        F.count(F.lit(1)).alias("count"), F.grouping_id().alias("grouping")
    )


def shared_sink(stores: PipelineStores) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function writing each grouping set of a result to its store."""
    targets = [
        (stores.search, SHARED_SETS["search_stats"], None),
        (stores.region, SHARED_SETS["region_stats"], None),
        (stores.time, SHARED_SETS["time_stats"], date_as_text),
    ]

    def write(batch: DataFrame, batch_id: int) -> None:
        # Up to four actions on one micro-batch result: keep it.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if batch.isEmpty():
                return
            for store, (keys, grouping), prepare in targets:
                rows = batch.where(F.col("grouping") == grouping).select(*keys, "count")
                rows = prepare(rows) if prepare else rows
                store.write_version(stamp_snapshot(rows, batch_id, keys), batch_id, replace=True)
        finally:
            batch.unpersist()

    return write


def start_shared_pipeline(
    raw: DataFrame,
    stores: PipelineStores,
    checkpoint: str,
    trigger: dict | None = None,
    time: Column | str | None = None,
) -> StreamingQuery:
    """One query filling the three snapshot stores, so each message is read and decoded once.

    Where the three separate queries of :func:`start_pipeline` each read the
    topic, this one runs the three counts as grouping sets of a single
    complete-mode aggregation and writes the three store versions under its
    one batch id. Prefer it when reading and decoding messages dominate.
    """
    for store in (stores.search, stores.region, stores.time):
        require_same_run(store, f"{checkpoint}/shared")
    events = decode_messages(raw, keep=("ingest_ts",), fields=TERM_REGION_FIELDS)
    return (
        shared_counts(events, time)
        .writeStream.outputMode("complete")
        .foreachBatch(shared_sink(stores))
        .option("checkpointLocation", f"{checkpoint}/shared")
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .start()
    )


__all__ = ["PipelineStores", "start_pipeline", "start_shared_pipeline"]
