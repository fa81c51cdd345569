"""Silent-region alerts and the submission intake over several micro-batches, restarts and repeated batches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from searchlens.plans import stream_jobs
from searchlens.sources.snapshot_store import SnapshotStore
from searchlens.sources.tables import read_messages, read_submissions
from searchlens.streaming.intake import IntakeTable
from searchlens.streaming.silences import SILENCE_SCHEMA
from tests.oracle import assert_matches_sql


def _in_parts(frame, folder: str, table: str, by, parts: int) -> None:
    """Append the table's rows as one file for each value of ``by``, largest first: not in order of arrival."""
    for part in reversed(range(parts)):
        frame.where(by == part).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def test_silences_do_not_depend_on_batches_and_survive_a_restart(spark, sf001, scratch_dir):
    messages = read_messages(spark, sf001)
    by = F.pmod(F.col("offset"), F.lit(3))
    run = {"folder": f"{scratch_dir}/run", "max_files_per_trigger": 1}
    _in_parts(messages.where("ingest_ts < '2024-01-15'"), f"{scratch_dir}/in", "search_messages", by, 3)
    stream_jobs.silent_regions(spark, f"{scratch_dir}/in", **run)
    store = SnapshotStore(spark, f"{scratch_dir}/run/store", "silent_regions", SILENCE_SCHEMA)
    # Noticed while the region was still silent.
    assert store.read_newest().where("resumed_at is null").count() > 0
    _in_parts(messages.where("ingest_ts >= '2024-01-15'"), f"{scratch_dir}/in", "search_messages", by, 3)
    got = stream_jobs.silent_regions(spark, f"{scratch_dir}/in", **run)
    assert len(store.complete_versions()) > 3
    assert_matches_sql(got, stream_jobs.SILENT_REGIONS_SQL, sf001)


def test_intake_keeps_first_deliveries_in_any_order(spark, sf001, scratch_dir):
    deliveries = read_submissions(spark, sf001)
    run = {"folder": f"{scratch_dir}/run", "max_files_per_trigger": 1}
    by = F.pmod(F.unix_seconds("received_at"), F.lit(13))
    _in_parts(deliveries.where(by < 9), f"{scratch_dir}/in", "search_submissions", by, 9)
    stream_jobs.search_intake(spark, f"{scratch_dir}/in", **run)
    _in_parts(deliveries.where(by >= 9), f"{scratch_dir}/in", "search_submissions", by, 13)
    got = stream_jobs.search_intake(spark, f"{scratch_dir}/in", **run)
    assert_matches_sql(got, stream_jobs.SEARCH_INTAKE_SQL, sf001)
    stored = IntakeTable(spark, f"{scratch_dir}/run/table").submissions()
    assert_matches_sql(
        stored,
        "SELECT * FROM search_submissions QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1",
        sf001,
    )


def test_a_batch_taken_in_twice_counts_once(spark, sf0001, scratch_dir):
    """A crash between the write and Spark's own record of it makes the batch run again."""
    table = IntakeTable(spark, f"{scratch_dir}/table")
    deliveries = read_submissions(spark, sf0001)
    halves = [deliveries.where(F.pmod("event_id", F.lit(2)) == half) for half in (0, 1)]
    for batch_id, half in ((0, 0), (0, 0), (1, 1), (1, 1)):
        table.take_in(halves[half], batch_id)
    assert_matches_sql(table.report(), stream_jobs.SEARCH_INTAKE_SQL, sf0001)


def test_silence_must_be_a_positive_time(spark, sf0001):
    with pytest.raises(ValueError):
        stream_jobs.silent_regions(spark, sf0001, silence_minutes=0)
