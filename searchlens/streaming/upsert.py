"""Keyed running totals merged per micro-batch (the scale-up of complete mode).

Complete mode rewrites every key on every trigger. Here the aggregation
runs in update mode, so a micro-batch emits only the keys it changed, with
their new running totals. Those rows are appended as change version
``batch_id``; the keyed table is the newest row per key (merge on read),
and every ``compact_every`` batches the merged table is written as a base
version, so a reader merges one base and a few recent changes. A replayed
micro-batch writes its changes again; no watermark, so nothing is late. With
``retain``, changes and bases that a newer base covers are removed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from searchlens.sources.snapshot_store import SnapshotStore
from searchlens.streaming.snapshots import require_same_run


def _schema(key: str) -> StructType:
    return StructType(
        [
            StructField(key, StringType()),
            StructField("count", LongType()),
            StructField("changed_in", LongType()),
            StructField("batch_id", LongType()),
        ]
    )


@dataclass(frozen=True)
class KeyedTable:
    """Running totals keyed by ``key``: change versions plus compacted bases."""

    spark: SparkSession
    root: str
    key: str = "search"
    compact_every: int = 10
    retain: int | None = None

    @cached_property
    def changes(self) -> SnapshotStore:
        return SnapshotStore(self.spark, self.root, "changes", _schema(self.key))

    @cached_property
    def bases(self) -> SnapshotStore:
        return SnapshotStore(self.spark, self.root, "base", _schema(self.key), self.retain)

    def upsert(self, changed: DataFrame, batch_id: int) -> None:
        """Merge the changed keys of micro-batch ``batch_id`` (key, count)."""
        rows = changed.select(self.key, "count", F.lit(int(batch_id)).cast("long").alias("changed_in"))
        self.changes.write_version(rows, batch_id, replace=True)
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.bases.write_version(self._merged(upto=batch_id).drop("batch_id"), batch_id, replace=True)
            if self.retain is not None:
                # Readers at work may hold the changes since the last base but one.
                self.changes.remove_superseded(self.retain * self.compact_every)

    def _merged(self, upto: int | None = None) -> DataFrame:
        base = self.bases.newest_complete_version(upto)
        newest_base = -1 if base is None else base
        change_ids = [c for c in self.changes.complete_versions(after=newest_base) if upto is None or c <= upto]
        parts = [self.changes.read_version(c) for c in change_ids]
        if base is not None:
            parts.insert(0, self.bases.read_version(base))
        if not parts:
            return self.changes.read_all()
        frame = parts[0]
        for part in parts[1:]:
            frame = frame.unionByName(part)
        latest = F.max_by(F.struct("count", "changed_in"), "changed_in")
        merged = frame.groupBy(self.key).agg(latest.alias("_latest"))
        return merged.select(
            self.key,
            F.col("_latest.count").alias("count"),
            F.col("_latest.changed_in").alias("changed_in"),
            F.lit(None).cast("long").alias("batch_id"),
        )

    def read(self) -> DataFrame:
        """One row per key: its running total and the micro-batch that last changed it."""
        return self._merged().select(self.key, "count", F.col("changed_in").alias("batch_id"))


def start_upsert_query(
    counts: DataFrame, table: KeyedTable, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start an update-mode query merging changed running totals into ``table``."""

    require_same_run(table.changes, checkpoint)
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(table.upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .start()
    )
