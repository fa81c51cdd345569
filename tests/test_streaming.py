"""Snapshot store and streaming queries: restarts, replays, empty batches, upserts."""

from __future__ import annotations

import datetime
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from searchlens.operators import counts, messages
from searchlens.schemas import SEARCH_STATS_SCHEMA
from searchlens.sources.snapshot_store import SnapshotStore
from searchlens.sources.tables import read_messages
from searchlens.plans.stream_jobs import run_live
from searchlens.streaming.pipeline import (
    PipelineStores,
    shared_counts,
    shared_sink,
    start_pipeline,
    start_search_query,
    start_shared_pipeline,
)
from searchlens.streaming.snapshots import await_queries, snapshot_sink, stamp_snapshot, start_snapshot_query
from searchlens.streaming.sources import read_message_stream
from searchlens.streaming.upsert import KeyedTable, start_upsert_query

DRAIN = {"availableNow": True}


def _split_messages(base: str, folder: str, parts: int) -> list[str]:
    """Write the message table as ``parts`` files, by offset order, into ``folder``."""
    table = pq.read_table(f"{base}/search_messages.parquet").sort_by([("offset", "ascending"), ("partition", "ascending")])
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))  # files are read in the order of their times
        paths.append(path)
    return paths


def _as_dict(frame, key):
    return {r[key]: r["count"] for r in frame.collect()}


def test_store_skips_complete_versions_and_ignores_partial_ones(spark, scratch_dir):
    store = SnapshotStore(spark, scratch_dir, "search_stats", SEARCH_STATS_SCHEMA)
    first = stamp_snapshot(spark.createDataFrame([("a", 1)], "search string, count long"), 0, ("search",))
    assert store.write_version(first, 0)
    assert not store.write_version(first, 0)
    os.makedirs(f"{scratch_dir}/search_stats/batch_id=1/attempt=crashed")  # a write that never finished
    assert store.complete_versions() == [0]
    newest = store.read_newest().collect()
    assert [(r.search, r["count"], r.batch_id) for r in newest] == [("a", 1, 0)]
    second = stamp_snapshot(spark.createDataFrame([("a", 3)], "search string, count long"), 1, ("search",))
    assert store.write_version(second, 1)
    assert store.complete_versions() == [0, 1]
    assert store.complete_versions(after=0) == [1]
    assert store.newest_complete_version() == 1 and store.newest_complete_version(upto=0) == 0
    assert [(r.search, r["count"]) for r in store.read_version(0).collect()] == [("a", 1)]
    assert store.read_all().count() == 2


def test_sink_skips_empty_batches_and_replays(spark, scratch_dir):
    store = SnapshotStore(spark, scratch_dir, "search_stats", SEARCH_STATS_SCHEMA)
    sink = snapshot_sink(store, ("search",))
    batch = spark.createDataFrame([("a", 2), (None, 1)], "search string, count long")
    sink(batch, 3)
    ids = sorted(r.doc_id for r in store.read_newest().collect())
    sink(batch, 3)
    assert store.complete_versions() == [3]
    assert sorted(r.doc_id for r in store.read_newest().collect()) == ids
    sink(spark.createDataFrame([], "search string, count long"), 4)
    assert store.complete_versions() == [3]
    assert all(len(i) == 24 for i in ids) and len(set(ids)) == 2


def test_stream_equals_batch_across_a_restart(spark, sf0001, scratch_dir):
    source = f"{scratch_dir}/topic"
    files = _split_messages(sf0001, f"{scratch_dir}/all", 4)
    os.makedirs(source)
    os.link(files[0], f"{source}/part-000.parquet")
    stores = PipelineStores(spark, f"{scratch_dir}/store")
    checkpoint = f"{scratch_dir}/checkpoint"

    def run():
        raw = read_message_stream(spark, source, max_files_per_trigger=1)
        events = messages.valid_events(raw, keep=("ingest_ts",))
        await_queries([start_search_query(events, stores, checkpoint, DRAIN)])

    run()
    assert stores.search.complete_versions() == [0]
    for path in files[1:]:
        os.link(path, f"{source}/{os.path.basename(path)}")
    run()
    assert stores.search.complete_versions() == [0, 1, 2, 3]
    want = _as_dict(counts.search_counts(messages.decode_messages(read_messages(spark, sf0001))), "search")
    assert _as_dict(stores.search.read_newest(), "search") == want
    # Every version is a full cumulative snapshot.
    first = _as_dict(stores.search.read_version(0), "search")
    assert sum(first.values()) < sum(want.values())


def test_pipeline_totals_agree_once_drained(spark, sf0001, scratch_dir):
    _split_messages(sf0001, f"{scratch_dir}/topic", 3)
    stores = PipelineStores(spark, f"{scratch_dir}/store")
    raw = read_message_stream(spark, f"{scratch_dir}/topic", max_files_per_trigger=1)
    await_queries(start_pipeline(raw, stores, f"{scratch_dir}/checkpoint", DRAIN, "ingest_ts"))
    totals = [
        stores.search.read_newest().agg(F.sum("count")).collect()[0][0],
        stores.region.read_newest().agg(F.sum("count")).collect()[0][0],
        stores.time.read_newest().agg(F.sum("count")).collect()[0][0],
    ]
    valid = messages.valid_events(read_messages(spark, sf0001)).count()
    assert totals == [valid] * 3
    assert stores.time.read_newest().where(~F.col("date").rlike(r"^\d{4}-\d{2}-\d{2}$")).count() == 0


def test_upsert_table_keeps_last_changing_batch(spark, sf0001, scratch_dir):
    files = _split_messages(sf0001, f"{scratch_dir}/topic", 5)
    table = KeyedTable(spark, f"{scratch_dir}/table", "search", compact_every=2)
    raw = read_message_stream(spark, f"{scratch_dir}/topic", max_files_per_trigger=1)
    changed = counts.search_counts(messages.valid_events(raw, keep=("ingest_ts",)))
    await_queries([start_upsert_query(changed, table, f"{scratch_dir}/checkpoint", DRAIN)])
    assert table.bases.complete_versions() == [2, 4]
    got = {r.search: (r["count"], r.batch_id) for r in table.read().collect()}
    # Brute force: the running total and the last file in which each term occurs.
    want = {}
    for i, path in enumerate(files):
        part = messages.valid_searches(messages.decode_messages(spark.read.parquet(path))).collect()
        for row in part:
            total, _ = want.get(row.search, (0, None))
            want[row.search] = (total + 1, i)
    assert got == want
    # A replayed micro-batch leaves the table unchanged.
    before = sorted(table.read().collect())
    table.upsert(spark.createDataFrame([("x", 99)], "search string, count long"), 4)
    assert sorted(table.read().collect()) == before


def test_event_time_stream_counts_late_messages_in_their_hour(spark, scratch_dir):
    # Four made-up micro-batches on 2024-01-15; the last one arrives late for 10:00.
    batches = [
        [("a", "2024-01-15 10:05:00")] * 2 + [("b", "2024-01-15 10:05:00")],
        [("a", "2024-01-15 15:00:00")] * 3 + [("b", "2024-01-15 15:00:00")] * 2 + [("c", "2024-01-15 15:00:00")],
        [("c", "2024-01-15 15:10:00")],
        [("a", "2024-01-15 10:30:00")],
    ]
    expected_after = [{10: 3}, {10: 3, 15: 6}, {10: 3, 15: 7}, {10: 4, 15: 7}]
    from searchlens.plans.stream_jobs import EVENT_HOUR_SCHEMA

    folder = f"{scratch_dir}/topic"
    os.makedirs(folder)
    store = SnapshotStore(spark, f"{scratch_dir}/store", "event_time_stats", EVENT_HOUR_SCHEMA)
    offset = 0
    for i, rows in enumerate(batches):
        values = [(offset + j, f'{{"search":"{s}","timestamp":"{t}"}}') for j, (s, t) in enumerate(rows)]
        frame = spark.createDataFrame(values, "offset long, v string").select(
            F.lit("t").alias("topic"), F.lit(0).alias("partition"), "offset",
            F.current_timestamp().alias("ingest_ts"), F.col("v").cast("binary").alias("value"),
        )
        staging = f"{scratch_dir}/staging{i}"
        frame.coalesce(1).write.parquet(staging)
        part = next(n for n in os.listdir(staging) if n.endswith(".parquet"))
        os.link(f"{staging}/{part}", f"{folder}/b{i}.parquet")
        offset += len(rows)
        # Each run restarts from the same checkpoint and drains the new file.
        raw = read_message_stream(spark, folder)
        hourly = counts.event_hour_counts(messages.valid_events(raw))
        await_queries([start_snapshot_query(hourly, store, ("event_hour",), f"{scratch_dir}/checkpoint", DRAIN)])
        now = {r.event_hour.hour: r["count"] for r in store.read_newest().collect()}
        assert now == expected_after[i]
    assert store.complete_versions() == [0, 1, 2, 3]


@pytest.mark.parametrize("parts", [1, 3])
def test_stream_result_does_not_depend_on_batch_boundaries(spark, sf0001, scratch_dir, parts):
    _split_messages(sf0001, f"{scratch_dir}/topic", parts)
    stores = PipelineStores(spark, f"{scratch_dir}/store")
    raw = read_message_stream(spark, f"{scratch_dir}/topic", max_files_per_trigger=1)
    events = messages.valid_events(raw, keep=("ingest_ts",))
    await_queries([start_search_query(events, stores, f"{scratch_dir}/checkpoint", DRAIN)])
    want = _as_dict(counts.search_counts(messages.decode_messages(read_messages(spark, sf0001))), "search")
    assert _as_dict(stores.search.read_newest(), "search") == want
    assert stores.search.complete_versions() == list(range(parts))


def test_large_state_store_resumes_after_a_restart(spark, sf0001, scratch_dir):
    from searchlens.session import LARGE_STATE_CONF

    previous = {key: spark.conf.get(key, None) for key in LARGE_STATE_CONF}
    for key, value in LARGE_STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        source = f"{scratch_dir}/topic"
        files = _split_messages(sf0001, f"{scratch_dir}/all", 2)
        os.makedirs(source)
        os.link(files[0], f"{source}/part-000.parquet")
        stores = PipelineStores(spark, f"{scratch_dir}/store")

        def run():
            raw = read_message_stream(spark, source, max_files_per_trigger=1)
            events = messages.decode_messages(raw, keep=("ingest_ts",))
            await_queries([start_search_query(events, stores, f"{scratch_dir}/checkpoint", DRAIN)])

        run()
        os.link(files[1], f"{source}/part-001.parquet")
        run()
        want = _as_dict(counts.search_counts(messages.decode_messages(read_messages(spark, sf0001))), "search")
        assert stores.search.complete_versions() == [0, 1]
        assert _as_dict(stores.search.read_newest(), "search") == want
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def test_shared_query_fills_the_same_stores_across_a_restart(spark, sf0001, scratch_dir):
    from searchlens.streaming.pipeline import start_shared_pipeline

    source = f"{scratch_dir}/topic"
    files = _split_messages(sf0001, f"{scratch_dir}/all", 3)
    os.makedirs(source)
    os.link(files[0], f"{source}/part-000.parquet")
    stores = PipelineStores(spark, f"{scratch_dir}/store")

    def run():
        raw = read_message_stream(spark, source, max_files_per_trigger=1)
        await_queries([start_shared_pipeline(raw, stores, f"{scratch_dir}/checkpoint", DRAIN, "ingest_ts")])

    run()
    for path in files[1:]:
        os.link(path, f"{source}/{os.path.basename(path)}")
    run()
    decoded = messages.decode_messages(read_messages(spark, sf0001), keep=("ingest_ts",))
    for store in (stores.search, stores.region, stores.time):
        assert store.complete_versions() == [0, 1, 2]
    assert _as_dict(stores.search.read_newest(), "search") == _as_dict(counts.search_counts(decoded), "search")
    assert _as_dict(stores.region.read_newest(), "region") == _as_dict(counts.region_counts(decoded), "region")
    want_time = {
        (r.date.isoformat(), r.hour): r["count"] for r in counts.time_counts(decoded, "ingest_ts").collect()
    }
    got_time = {(r.date, r.hour): r["count"] for r in stores.time.read_newest().collect()}
    assert got_time == want_time


def test_previews_print_the_largest_counts_first(spark, sf0001, scratch_dir, capsys):
    _split_messages(sf0001, f"{scratch_dir}/topic", 1)
    stores = PipelineStores(spark, f"{scratch_dir}/store")
    raw = read_message_stream(spark, f"{scratch_dir}/topic")
    events = messages.decode_messages(raw, keep=("ingest_ts",))
    await_queries([start_search_query(events, stores, f"{scratch_dir}/checkpoint", DRAIN, preview_rows=3)])
    printed = capsys.readouterr().out
    top = counts.search_counts(messages.decode_messages(read_messages(spark, sf0001)))
    leader = top.orderBy(F.col("count").desc(), F.col("search").asc_nulls_last()).first()
    lines = [line for line in printed.splitlines() if line.startswith("|")]
    assert len(lines) == 4  # header and three rows
    cells = [cell.strip() for cell in lines[1].strip("|").split("|")]
    assert cells == [leader.search.strip(), str(leader["count"])]


def test_shared_sink_writes_each_set_and_a_replay_again(spark, scratch_dir):
    from searchlens.streaming.pipeline import SHARED_SETS, shared_sink

    stores = PipelineStores(spark, f"{scratch_dir}/store")
    sink = shared_sink(stores)
    rows = [
        ("a", None, None, None, 3, SHARED_SETS["search_stats"][1]),
        (None, None, None, None, 2, SHARED_SETS["region_stats"][1]),
        (None, "Ordu", None, None, 1, SHARED_SETS["region_stats"][1]),
        (None, None, datetime.date(2024, 1, 5), 7, 3, SHARED_SETS["time_stats"][1]),
    ]
    batch = spark.createDataFrame(rows, "search string, region string, date date, hour int, count long, grouping int")
    sink(batch, 0)
    attempts = os.listdir(f"{scratch_dir}/store/region_stats/batch_id=0")
    sink(batch, 0)
    assert set(attempts) < set(os.listdir(f"{scratch_dir}/store/region_stats/batch_id=0"))
    assert _as_dict(stores.search.read_newest(), "search") == {"a": 3}
    assert _as_dict(stores.region.read_newest(), "region") == {None: 2, "Ordu": 1}
    assert [(r.date, r.hour, r["count"]) for r in stores.time.read_newest().collect()] == [("2024-01-05", 7, 3)]
    sink(spark.createDataFrame([], batch.schema), 1)
    assert stores.search.complete_versions() == [0]


class Crash(Exception):
    """Stands for a lost process."""


def _crash_after(write):
    def crashing(batch, batch_id):
        write(batch, batch_id)
        raise Crash

    return crashing


@pytest.mark.parametrize("sink", ["snapshot", "shared", "upsert"])
def test_stream_resumes_after_a_crash_behind_its_write(spark, sf0001, scratch_dir, sink):
    files = _split_messages(sf0001, f"{scratch_dir}/all", 2)
    os.makedirs(f"{scratch_dir}/topic")
    os.link(files[0], f"{scratch_dir}/topic/0.parquet")
    stores = PipelineStores(spark, f"{scratch_dir}/store")
    table = KeyedTable(spark, f"{scratch_dir}/table", "search")
    raw = read_message_stream(spark, f"{scratch_dir}/topic", max_files_per_trigger=1)
    terms = counts.search_counts(messages.valid_events(raw, keep=("ingest_ts",)))
    frame, mode, write, start, read = {
        "snapshot": (
            terms,
            "complete",
            snapshot_sink(stores.search, ("search",)),
            lambda checkpoint: start_snapshot_query(terms, stores.search, ("search",), checkpoint, DRAIN),
            lambda: stores.search.read_newest(),
        ),
        "shared": (
            shared_counts(messages.decode_messages(raw, keep=("ingest_ts",)), "ingest_ts"),
            "complete",
            shared_sink(stores),
            lambda checkpoint: start_shared_pipeline(
                raw, stores, checkpoint.removesuffix("/shared"), DRAIN, "ingest_ts"
            ),
            lambda: stores.search.read_newest(),
        ),
        "upsert": (
            terms,
            "update",
            table.upsert,
            lambda checkpoint: start_upsert_query(terms, table, checkpoint, DRAIN),
            lambda: table.read(),
        ),
    }[sink]
    checkpoint = f"{scratch_dir}/checkpoint/shared"
    writer = frame.writeStream.outputMode(mode).foreachBatch(_crash_after(write)).trigger(**DRAIN)
    with pytest.raises(Exception, match="Crash"):
        writer.option("checkpointLocation", checkpoint).start().awaitTermination()
    os.link(files[1], f"{scratch_dir}/topic/1.parquet")
    await_queries([start(checkpoint)])
    want = _as_dict(counts.search_counts(messages.valid_events(read_messages(spark, sf0001))), "search")
    assert _as_dict(read(), "search") == want
    with pytest.raises(ValueError, match="another run"):
        start(f"{scratch_dir}/other/shared")


def test_live_job_continues_in_its_folder_and_keeps_few_versions(spark, sf0001, scratch_dir):
    files = _split_messages(sf0001, f"{scratch_dir}/all", 4)
    os.makedirs(f"{scratch_dir}/topic")
    stores = PipelineStores(spark, f"{scratch_dir}/live/store")
    for part in (files[:3], files[3:]):
        for path in part:
            os.link(path, f"{scratch_dir}/topic/{os.path.basename(path)}")
        run_live(spark, f"{scratch_dir}/topic", f"{scratch_dir}/live", max_files_per_trigger=1, retain=2, trigger=DRAIN)
    # The first run kept versions 1 and 2; the second removes only what it wrote itself.
    assert stores.search.complete_versions() == [1, 2, 3]
    valid = messages.valid_events(read_messages(spark, sf0001)).count()
    assert stores.region.read_newest().agg(F.sum("count")).first()[0] == valid


def test_one_failing_query_stops_the_others(spark, sf0001, scratch_dir):
    _split_messages(sf0001, f"{scratch_dir}/topic", 1)
    raw = read_message_stream(spark, f"{scratch_dir}/topic")
    healthy = raw.writeStream.format("noop").option("checkpointLocation", f"{scratch_dir}/a").start()
    failing = (
        raw.writeStream.foreachBatch(_crash_after(lambda batch, batch_id: None))
        .option("checkpointLocation", f"{scratch_dir}/b")
        .start()
    )
    with pytest.raises(Exception, match="Crash"):
        await_queries([healthy, failing], drain=False)
    assert not healthy.isActive


def test_versions_are_found_without_sparks_own_marker(spark, scratch_dir):
    setting = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop.set(setting, "false")
    try:
        store = SnapshotStore(spark, scratch_dir, "search_stats", SEARCH_STATS_SCHEMA)
        rows = spark.createDataFrame([("a", 1)], "search string, count long")
        store.write_version(stamp_snapshot(rows, 0, ("search",)), 0)
    finally:
        hadoop.unset(setting)
    assert store.read_newest().count() == 1
