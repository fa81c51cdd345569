"""Intake of search-box submissions: each kept once, however often and late its browser sent it again.

A micro-batch is reduced to the first delivery of each submission and to the
deliveries per date, and written as the change numbered by the batch; a batch
that runs again after a crash replaces its own change. The stored submissions
are the earliest delivery of each id over all changes. Every few batches they
are written as a base, so that a reader merges one base and few changes. No id
is ever forgotten, so a repeat is noticed after any time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from searchlens.functions.time import date_utc
from searchlens.schemas import SEARCH_SUBMISSIONS_SCHEMA
from searchlens.sources.snapshot_store import SnapshotStore
from searchlens.streaming.snapshots import require_same_run

_BATCH = StructField("batch_id", LongType())
_SUBMISSIONS = StructType([*SEARCH_SUBMISSIONS_SCHEMA.fields, _BATCH])
_DELIVERIES = StructType([StructField("received_date", DateType()), StructField("deliveries", LongType()), _BATCH])


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """The earliest delivery of each ``event_id``, with all its columns."""
    names = SEARCH_SUBMISSIONS_SCHEMA.fieldNames()
    earliest = F.min(F.struct("received_at", *[n for n in names if n != "received_at"]))
    return deliveries.groupBy(F.col("event_id").alias("_id")).agg(earliest.alias("_first")).select(
        *[F.col(f"_first.{name}") for name in names]
    )


@dataclass(frozen=True)
class IntakeTable:
    """The stored submissions under ``root``, and the deliveries counted per date."""

    spark: SparkSession
    root: str
    compact_every: int = 10

    @cached_property
    def changes(self) -> SnapshotStore:
        return SnapshotStore(self.spark, self.root, "changes", _SUBMISSIONS)

    @cached_property
    def bases(self) -> SnapshotStore:
        return SnapshotStore(self.spark, self.root, "submissions", _SUBMISSIONS)

    @cached_property
    def deliveries(self) -> SnapshotStore:
        return SnapshotStore(self.spark, self.root, "deliveries", _DELIVERIES)

    def take_in(self, batch: DataFrame, batch_id: int) -> None:
        """Store micro-batch ``batch_id``; storing it again changes nothing."""
        per_date = batch.groupBy(date_utc(F.col("received_at")).alias("received_date")).agg(
            F.count(F.lit(1)).alias("deliveries")
        )
        self.deliveries.write_version(per_date, batch_id, replace=True)
        self.changes.write_version(first_deliveries(batch), batch_id, replace=True)
        if batch_id and batch_id % self.compact_every == 0:
            self.compact()

    def submissions(self) -> DataFrame:
        """One row per ``event_id``: its first delivery."""
        base = self.bases.newest_complete_version()
        newer = [self.changes.read_version(v) for v in self.changes.complete_versions(after=base)]
        if not newer:
            return self.bases.read_newest().drop("batch_id")
        stored = [] if base is None else [self.bases.read_version(base)]
        return first_deliveries(reduce(DataFrame.union, stored + newer))

    def compact(self) -> None:
        """Write the stored submissions as one table that covers all changes so far."""
        changes = self.changes.newest_complete_version()
        if changes is not None and not self.bases.is_complete(changes):
            self.bases.write_version(self.submissions(), changes)

    def report(self) -> DataFrame:
        """Per date of arrival: all deliveries, those that brought a new submission, and the repeats."""
        arrived = self.deliveries.read_all().groupBy("received_date").agg(F.sum("deliveries").alias("deliveries"))
        new = self.submissions().groupBy(date_utc(F.col("received_at")).alias("received_date")).agg(
            F.count(F.lit(1)).alias("submissions")
        )
        submissions = F.coalesce("submissions", F.lit(0))
        return arrived.join(new, "received_date", "left").select(
            "received_date",
            "deliveries",
            submissions.alias("submissions"),
            (F.col("deliveries") - submissions).alias("repeats"),
        )


def start_intake(
    deliveries: DataFrame, table: IntakeTable, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start the query that takes the stream ``deliveries`` into ``table``."""
    require_same_run(table.changes, checkpoint)
    return (
        deliveries.writeStream.foreachBatch(table.take_in)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .start()
    )
