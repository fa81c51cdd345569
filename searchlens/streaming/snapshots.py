"""Snapshot queries: a running aggregate written as one store version per micro-batch.

Each query runs in complete mode and hands every micro-batch to
``foreachBatch``. A non-empty result becomes version ``batch_id`` of its
store (see :mod:`searchlens.sources.snapshot_store`); an empty one leaves the
previous version in place. The checkpoint keeps the running counts and the
batch ids, so a restart resumes both. A replayed micro-batch always runs, as
Spark has to rebuild its running counts, and writes its version again.
"""

from __future__ import annotations

import time as _time
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from searchlens.functions.time import iso_utc_text
from searchlens.sources.snapshot_store import SnapshotStore, path_exists


def stamp_snapshot(counts: DataFrame, batch_id: int, keys: Sequence[str], now: Column | None = None) -> DataFrame:
    """Add a deterministic 24-hex ``doc_id`` and the write instant ``updated_at``.

    The id hashes the batch id and the keys (as JSON, so a null key and an
    empty one differ), so a rewritten version carries the same ids.
    """
    key_json = F.to_json(F.struct(*[F.col(k) for k in keys]))
    doc_id = F.substring(F.sha2(F.concat(F.lit(f"{int(batch_id)}:"), key_json), 256), 1, 24)
    stamp = F.current_timestamp() if now is None else now
    return counts.withColumns({"doc_id": doc_id, "updated_at": iso_utc_text(stamp)})


def date_as_text(counts: DataFrame) -> DataFrame:
    """Store ``date`` as 'yyyy-MM-dd' text, as the hourly store keeps it."""
    return counts.withColumn("date", F.date_format(F.col("date"), "yyyy-MM-dd"))


def snapshot_sink(
    store: SnapshotStore,
    keys: Sequence[str],
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    preview_rows: int = 0,
    preview_order: Sequence[Column] | None = None,
) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function writing each non-empty result as a version."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # The callback runs several actions; keep the micro-batch result.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if batch.isEmpty():
                return
            if preview_rows:
                ordered = batch.orderBy(*preview_order) if preview_order else batch
                ordered.show(preview_rows, truncate=False)
            rows = prepare(batch) if prepare else batch
            store.write_version(stamp_snapshot(rows, batch_id, keys), batch_id, replace=True)
        finally:
            batch.unpersist()

    return write


def require_same_run(store: SnapshotStore, checkpoint: str) -> None:
    """Raise ``ValueError`` if ``store`` has versions but ``checkpoint``, which would number them, is new.

    A new checkpoint counts from zero, so its versions would mix with those of
    an earlier run.
    """
    if not path_exists(store.spark, f"{checkpoint}/offsets") and store.newest_complete_version() is not None:
        raise ValueError(f"{store.path} holds versions of another run; resume its checkpoint or use a new store")


def start_snapshot_query(
    counts: DataFrame,
    store: SnapshotStore,
    keys: Sequence[str],
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    preview_rows: int = 0,
    preview_order: Sequence[Column] | None = None,
) -> StreamingQuery:
    """Start a complete-mode query writing ``counts`` to ``store``.

    ``trigger`` is passed to ``DataStreamWriter.trigger``; the default is the
    live job's ``processingTime='5 seconds'``. Use ``availableNow=True`` for
    backfills and tests. ``preview_rows`` above 0 prints that many rows of
    each micro-batch result, in ``preview_order``, untruncated.
    """
    require_same_run(store, checkpoint)
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(snapshot_sink(store, keys, prepare, preview_rows, preview_order))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def await_queries(queries: Sequence[StreamingQuery], drain: bool = True, poll_seconds: float = 0.5) -> None:
    """Wait for a set of queries; stop them all when one fails.

    With ``drain=True`` (``availableNow`` triggers) every query runs until it
    has processed its input. Otherwise the first query to end, for any
    reason, stops the others, as a live job must.
    """
    try:
        while True:
            ended = [q for q in queries if not q.isActive]
            failed = [q for q in ended if q.exception() is not None]
            if failed:
                raise failed[0].exception()
            if ended and (not drain or len(ended) == len(queries)):
                return
            _time.sleep(poll_seconds)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
