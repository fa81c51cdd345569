"""Streaming jobs over the message topic, each run until its input is drained.

Each job reads ``search_messages`` as a file stream, runs its query with an
``availableNow`` trigger under a fresh folder of the session's shared
storage folder (checkpoints and stores), and returns the final stored
result. A stream's final result equals the batch count over the same
messages, so its SQL is the batch statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from searchlens.operators import counts, reports
from searchlens.operators.messages import decode_messages
from searchlens.plans.message_jobs import (
    DECODED_MESSAGES_SQL,
    EVENT_TIME_SQL,
    REGION_COUNTS_SQL,
    SEARCH_COUNTS_SQL,
    TIME_COUNTS_SQL,
)
from searchlens.schemas import (
    SEARCH_STATS_SCHEMA,
    SEARCH_SUBMISSIONS_SCHEMA,
    TERM_FIELDS,
    TERM_REGION_FIELDS,
    TERM_SENT_FIELDS,
)
from searchlens.session import job_folder
from searchlens.sources.snapshot_store import SnapshotStore
from searchlens.sources.tables import read_messages, table_path
from searchlens.streaming.archive import archive_totals, start_archive
from searchlens.streaming.intake import IntakeTable, start_intake
from searchlens.streaming.pipeline import (
    PipelineStores,
    start_pipeline,
    start_region_query,
    start_search_query,
    start_shared_pipeline,
    start_time_query,
)
from searchlens.streaming.silences import SILENCE_SCHEMA, start_silence_query
from searchlens.streaming.snapshots import await_queries, start_snapshot_query, stamp_snapshot
from searchlens.streaming.sources import read_message_stream
from searchlens.streaming.upsert import KeyedTable, start_upsert_query

DRAIN = {"availableNow": True}

EVENT_HOUR_SCHEMA = StructType(
    [
        StructField("doc_id", StringType()),
        StructField("event_hour", TimestampType()),
        StructField("count", LongType()),
        StructField("batch_id", LongType()),
        StructField("updated_at", StringType()),
    ]
)


def _stream_events(
    spark: SparkSession, base_dir: str, fields: tuple[str, ...], max_files_per_trigger: int | None
) -> DataFrame:
    source = table_path(base_dir, "search_messages")
    raw = read_message_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    return decode_messages(raw, keep=("ingest_ts",), fields=fields)


def run_live(
    spark: SparkSession,
    source: str,
    folder: str,
    fmt: str = "parquet",
    options: dict | None = None,
    max_files_per_trigger: int | None = None,
    retain: int = 3,
    trigger: dict | None = None,
    checkpoint: str | None = None,
) -> PipelineStores:
    """Keep the term, region and hour stores under ``folder`` up to date until a query ends or fails.

    ``source`` is a folder of message files; with ``fmt="kafka"``, ``options``
    name the topic. ``folder`` also holds the checkpoint unless ``checkpoint``
    names another place, so the same call resumes. Each store keeps its newest
    ``retain`` versions of this run. Returns the stores.
    """
    raw = read_message_stream(spark, source, fmt, options, max_files_per_trigger)
    stores = PipelineStores(spark, f"{folder}/store", retain)
    queries = start_pipeline(raw, stores, checkpoint or f"{folder}/checkpoint", trigger)
    await_queries(queries, drain="availableNow" in (trigger or {}))
    return stores


def _run(*queries) -> None:
    await_queries(list(queries), drain=True)


def stream_search_counts(
    spark: SparkSession, base_dir: str, folder: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running count per term kept as a versioned snapshot by a restartable stream."""
    root = folder or job_folder(spark, "stream_search_counts")
    stores = PipelineStores(spark, f"{root}/store")
    _run(start_search_query(_stream_events(spark, base_dir, TERM_FIELDS, max_files_per_trigger), stores, f"{root}/checkpoint", DRAIN))
    return stores.search.read_newest().select("search", "count")


STREAM_SEARCH_COUNTS_SQL = SEARCH_COUNTS_SQL


def stream_region_counts(
    spark: SparkSession, base_dir: str, folder: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running count per region (null region a row) kept as a versioned snapshot."""
    root = folder or job_folder(spark, "stream_region_counts")
    stores = PipelineStores(spark, f"{root}/store")
    _run(start_region_query(_stream_events(spark, base_dir, TERM_REGION_FIELDS, max_files_per_trigger), stores, f"{root}/checkpoint", DRAIN))
    return stores.region.read_newest().select("region", "count")


STREAM_REGION_COUNTS_SQL = REGION_COUNTS_SQL


def stream_time_counts(
    spark: SparkSession, base_dir: str, folder: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running count per arrival (date, hour), stored as a sparse hourly snapshot."""
    root = folder or job_folder(spark, "stream_time_counts")
    stores = PipelineStores(spark, f"{root}/store")
    _run(start_time_query(_stream_events(spark, base_dir, TERM_FIELDS, max_files_per_trigger), stores, f"{root}/checkpoint", DRAIN, "ingest_ts"))
    stored = stores.time.read_newest()
    return stored.select(F.to_date("date", "yyyy-MM-dd").alias("date"), "hour", "count")


STREAM_TIME_COUNTS_SQL = TIME_COUNTS_SQL


def live_processing_hour_counts(
    spark: SparkSession, base_dir: str, folder: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The live job's hour buckets, taken from the wall clock as each micro-batch runs."""
    root = folder or job_folder(spark, "live_processing_hour_counts")
    stores = PipelineStores(spark, f"{root}/store")
    _run(start_time_query(_stream_events(spark, base_dir, TERM_FIELDS, max_files_per_trigger), stores, f"{root}/checkpoint", DRAIN, None))
    stored = stores.time.read_newest()
    return stored.select(F.to_date("date", "yyyy-MM-dd").alias("date"), "hour", "count")


def stream_event_time_counts(
    spark: SparkSession, base_dir: str, folder: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running count per event-time hour; no watermark, so late messages count in their hour."""
    root = folder or job_folder(spark, "stream_event_time_counts")
    store = SnapshotStore(spark, f"{root}/store", "event_time_stats", EVENT_HOUR_SCHEMA)
    hourly = counts.event_hour_counts(_stream_events(spark, base_dir, TERM_SENT_FIELDS, max_files_per_trigger))
    _run(start_snapshot_query(hourly, store, ("event_hour",), f"{root}/checkpoint", DRAIN))
    return store.read_newest().select("event_hour", "count")


STREAM_EVENT_TIME_COUNTS_SQL = DECODED_MESSAGES_SQL + f"""
, timed AS (SELECT {EVENT_TIME_SQL} AS event_ts FROM valid)
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', event_ts))) AS event_hour, count(*) AS count
FROM timed GROUP BY 1
"""


def search_analytics_stream(
    spark: SparkSession, base_dir: str, folder: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The whole streaming job, drained, summarised from its three stores."""
    root = folder or job_folder(spark, "search_analytics_stream")
    stores = PipelineStores(spark, f"{root}/store")
    raw = read_message_stream(
        spark, table_path(base_dir, "search_messages"), max_files_per_trigger=max_files_per_trigger
    )
    await_queries(start_pipeline(raw, stores, f"{root}/checkpoint", DRAIN, "ingest_ts"), drain=True)
    return reports.summary(stores.search.read_newest(), stores.region.read_newest())


SEARCH_ANALYTICS_STREAM_SQL = DECODED_MESSAGES_SQL + """
SELECT count(*) AS total_searches,
       count(DISTINCT search) AS unique_terms,
       (SELECT count(*) FROM (SELECT DISTINCT region FROM valid)) AS unique_regions,
       count(*) > 0 AS is_active
FROM valid
"""


def search_analytics_shared_stream(
    spark: SparkSession, base_dir: str, folder: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The three stores from one query (grouping sets), drained, summarised like the three-query job."""
    root = folder or job_folder(spark, "search_analytics_shared_stream")
    stores = PipelineStores(spark, f"{root}/store")
    raw = read_message_stream(
        spark, table_path(base_dir, "search_messages"), max_files_per_trigger=max_files_per_trigger
    )
    await_queries([start_shared_pipeline(raw, stores, f"{root}/checkpoint", DRAIN, "ingest_ts")], drain=True)
    return reports.summary(stores.search.read_newest(), stores.region.read_newest())


SEARCH_ANALYTICS_SHARED_STREAM_SQL = SEARCH_ANALYTICS_STREAM_SQL


def stream_search_counts_upsert(
    spark: SparkSession, base_dir: str, folder: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Update-mode term counts merged into a keyed table: search, count, last changing batch."""
    root = folder or job_folder(spark, "stream_search_counts_upsert")
    table = KeyedTable(spark, f"{root}/table", "search")
    changed = counts.search_counts(_stream_events(spark, base_dir, TERM_FIELDS, max_files_per_trigger))
    _run(start_upsert_query(changed, table, f"{root}/checkpoint", DRAIN))
    return table.read()


STREAM_SEARCH_COUNTS_UPSERT_SQL = DECODED_MESSAGES_SQL + """
SELECT search, count(*) AS count, CAST(0 AS BIGINT) AS batch_id FROM valid GROUP BY search
"""


def backfill_search_store(
    spark: SparkSession, base_dir: str, batch_id: int = 0, store_root: str | None = None
) -> DataFrame:
    """Count the whole message log as a static table and write it as one term-store version.

    The version is written whole or not at all; a batch id already complete
    is skipped, and older versions stay for running readers.
    """
    root = store_root or f"{job_folder(spark, 'backfill_search_store')}/store"
    store = SnapshotStore(spark, root, "search_stats", SEARCH_STATS_SCHEMA)
    totals = counts.search_counts(decode_messages(read_messages(spark, base_dir), keep=(), fields=TERM_FIELDS))
    store.write_version(stamp_snapshot(totals, batch_id, ("search",)), batch_id)
    return store.read_version(batch_id).select("search", "count", "batch_id")


BACKFILL_SEARCH_STORE_SQL = DECODED_MESSAGES_SQL + """
SELECT search, count(*) AS count, CAST(0 AS BIGINT) AS batch_id FROM valid GROUP BY search
"""


def search_event_archive(
    spark: SparkSession, base_dir: str, folder: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Archive the topic by arrival date, and count per date what was archived and what was set aside."""
    root = folder or job_folder(spark, "search_event_archive")
    source = table_path(base_dir, "search_messages")
    raw = read_message_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    _run(start_archive(raw, f"{root}/archive", f"{root}/checkpoint", DRAIN))
    return archive_totals(spark, f"{root}/archive")


SEARCH_EVENT_ARCHIVE_SQL = DECODED_MESSAGES_SQL + """
SELECT CAST(timezone('UTC', ingest_ts) AS DATE) AS arrival_date, count(*) AS messages,
       count(*) FILTER (WHERE search IS NOT NULL) AS archived,
       count(*) FILTER (WHERE ok AND search IS NULL) AS no_term,
       count(*) FILTER (WHERE NOT ok) AS unreadable
FROM decoded GROUP BY 1
"""


def silent_regions(
    spark: SparkSession,
    base_dir: str,
    silence_minutes: int = 360,
    folder: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Every time that a region's searches stopped coming for longer than ``silence_minutes``, and when they returned."""
    root = folder or job_folder(spark, "silent_regions")
    store = SnapshotStore(spark, f"{root}/store", "silent_regions", SILENCE_SCHEMA)
    events = _stream_events(spark, base_dir, TERM_REGION_FIELDS, max_files_per_trigger)
    _run(start_silence_query(events, store, f"{root}/checkpoint", silence_minutes, DRAIN))
    return store.read_newest().drop("batch_id")


SILENT_REGIONS_SQL = DECODED_MESSAGES_SQL + """
, spaced AS (
    SELECT region, ingest_ts AS last_event_at,
           lead(ingest_ts) OVER (PARTITION BY region ORDER BY ingest_ts) AS resumed_at
    FROM valid
)
SELECT region, last_event_at, last_event_at + INTERVAL 6 HOUR AS alert_at, resumed_at
FROM spaced
WHERE coalesce(resumed_at, (SELECT max(ingest_ts) FROM search_messages)) > last_event_at + INTERVAL 6 HOUR
"""


def search_intake(
    spark: SparkSession, base_dir: str, folder: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Take in the search box's submissions once each; per date, the deliveries, new submissions and repeats."""
    root = folder or job_folder(spark, "search_intake")
    table = IntakeTable(spark, f"{root}/table")
    deliveries = read_message_stream(
        spark,
        table_path(base_dir, "search_submissions"),
        max_files_per_trigger=max_files_per_trigger,
        schema=SEARCH_SUBMISSIONS_SCHEMA,
    )
    _run(start_intake(deliveries, table, f"{root}/checkpoint", DRAIN))
    table.compact()
    return table.report()


SEARCH_INTAKE_SQL = """
WITH marked AS (
    SELECT CAST(timezone('UTC', received_at) AS DATE) AS received_date,
           row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1 AS new
    FROM search_submissions
)
SELECT received_date, count(*) AS deliveries, count(*) FILTER (WHERE new) AS submissions,
       count(*) FILTER (WHERE NOT new) AS repeats
FROM marked GROUP BY received_date
"""
