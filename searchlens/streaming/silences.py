"""Live alerts for regions from which searches stop coming.

The running state is the first and last search of each region in each stretch
of time as long as the silence to report. Gaps inside a stretch are too short
to matter, so those two instants are enough, in whatever order messages are
read. After every micro-batch the clock is the newest arrival of any message:
a region is reported as soon as that clock shows it silent, without waiting for
its next search.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from searchlens.sources.snapshot_store import SnapshotStore
from searchlens.streaming.snapshots import start_snapshot_query

SILENCE_SCHEMA = StructType(
    [
        StructField("region", StringType()),
        StructField("last_event_at", TimestampType()),
        StructField("alert_at", TimestampType()),
        StructField("resumed_at", TimestampType()),
        StructField("batch_id", LongType()),
    ]
)


def region_activity(events: DataFrame, silence_minutes: int) -> DataFrame:
    """First and last arrival per region and stretch of time; messages without a search are kept apart, for the clock."""
    if silence_minutes < 1:
        raise ValueError("silence_minutes must be at least 1")
    valid = F.col("search").isNotNull()
    return events.groupBy(
        valid.alias("valid"),
        F.when(valid, F.col("region")).alias("region"),
        F.floor(F.unix_seconds("ingest_ts") / (60 * silence_minutes)).alias("stretch"),
    ).agg(F.min("ingest_ts").alias("first_at"), F.max("ingest_ts").alias("last_at"))


def silences(activity: DataFrame, silence_minutes: int) -> DataFrame:
    """One row per silence: the search before it, when it was noticed and the search that ended it (null: none yet)."""
    micros = silence_minutes * 60_000_000

    def silent(until: Column) -> Column:
        return F.unix_micros(until) - F.unix_micros("last_event_at") > micros

    clock = activity.agg(F.max("last_at")).scalar()
    by_region = Window.partitionBy("region").orderBy("stretch")
    return (
        activity.where("valid")
        .select("region", F.col("last_at").alias("last_event_at"), F.lead("first_at").over(by_region).alias("resumed_at"))
        .where(silent(F.coalesce("resumed_at", clock)))
        .withColumn("alert_at", F.timestamp_micros(F.unix_micros("last_event_at") + micros))
    )


def start_silence_query(
    events: DataFrame, store: SnapshotStore, checkpoint: str, silence_minutes: int = 360, trigger: dict | None = None
) -> StreamingQuery:
    """Start the query that keeps ``store`` at the silences known after each micro-batch."""
    report: Callable[[DataFrame], DataFrame] = lambda activity: silences(activity, silence_minutes)
    return start_snapshot_query(
        region_activity(events, silence_minutes), store, ("region", "last_event_at"), checkpoint, trigger, prepare=report
    )
