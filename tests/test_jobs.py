"""Jobs without a SQL statement, checked against brute-force versions on the odd tables."""

from __future__ import annotations

import datetime
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from searchlens.operators import messages, snapshots
from searchlens.plans import store_jobs, stream_jobs
from searchlens.sources.tables import read_messages, read_stats


def _newest(path: str, key: str) -> dict:
    """Newest snapshot in plain Python: largest batch_id, largest count per key."""
    rows = pq.read_table(path).to_pylist()
    if not rows:
        return {}
    top = max(r["batch_id"] for r in rows)
    out: dict = {}
    for r in rows:
        if r["batch_id"] == top:
            out[r[key]] = max(out.get(r[key], r["count"]), r["count"])
    return out


def _top10(counts: dict) -> list[tuple]:
    # Largest count first; ties by key in code-point order, null last.
    ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))
    return [(rank, key, value) for rank, (key, value) in enumerate(ordered[:10], start=1)]


def test_dashboard_matches_brute_force(spark, odd):
    frame = store_jobs.dashboard(spark, odd)
    assert frame.columns == ["panel", "rank", "name", "value", "last_updated"]
    rows = frame.collect()
    got = {p: sorted((r.rank, r.name, r.value) for r in rows if r.panel == p) for p in ("topSearches", "regionDistribution")}
    assert got["topSearches"] == _top10(_newest(f"{odd}/search_stats.parquet", "search"))
    assert got["regionDistribution"] == _top10(_newest(f"{odd}/region_stats.parquet", "region"))
    assert len({r.last_updated for r in rows}) == 1


def test_batch_report_appends_each_run(spark, odd, scratch_dir):
    log = f"{scratch_dir}/reports"
    first = store_jobs.batch_report(spark, odd, report_log=log).collect()
    second = store_jobs.batch_report(spark, odd, report_log=log).collect()
    assert len(first) == len(second) > 0
    assert {r.generated_at for r in first}.isdisjoint({r.generated_at for r in second})
    parts = sorted(name for name in os.listdir(log) if name.startswith("report_type="))
    assert parts == ["report_type=all_time_top_regions", "report_type=all_time_top_searches"]
    logged = spark.read.parquet(log)
    assert logged.count() == len(first) + len(second)
    want_terms = [(k, v) for _, k, v in _top10(_newest(f"{odd}/search_stats.parquet", "search"))]
    got_terms = sorted(
        ((r.search, r.total_count) for r in first if r.report_type == "all_time_top_searches"),
        key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""),
    )
    assert got_terms == want_terms
    assert all(r.region is None for r in first if r.report_type == "all_time_top_searches")
    assert all(r.search is None for r in first if r.report_type == "all_time_top_regions")


def test_live_hour_counts_use_the_processing_clock(spark, odd):
    before = datetime.datetime.now(datetime.timezone.utc)
    rows = stream_jobs.live_processing_hour_counts(spark, odd).collect()
    after = datetime.datetime.now(datetime.timezone.utc)
    valid = messages.valid_events(read_messages(spark, odd)).count()
    assert sum(r["count"] for r in rows) == valid
    assert {r.date for r in rows} <= {before.date(), after.date()}
    assert {r.hour for r in rows} <= set(range(before.hour, after.hour + 1)) | {before.hour, after.hour}


def test_approx_distinct_terms_on_odd_tables(spark, odd):
    from searchlens.plans import message_jobs

    got = {r.date: r.approx_terms for r in message_jobs.approx_distinct_terms_per_day(spark, odd).collect()}
    valid = messages.valid_events(read_messages(spark, odd), keep=("ingest_ts",))
    terms: dict = {}
    for r in valid.select(F.unix_seconds("ingest_ts").alias("s"), "search").collect():
        day = datetime.datetime.fromtimestamp(r.s, datetime.timezone.utc).date()
        terms.setdefault(day, set()).add(r.search)
    exact = {day: len(found) for day, found in terms.items()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_unreadable_clock_is_an_error(spark, sf0001):
    with pytest.raises(ValueError):
        store_jobs.daily_trend(spark, sf0001, as_of="2024-01-30")


def test_typed_write_instant_of_the_newest_snapshot(spark, sf0001):
    newest = snapshots.newest_written(read_stats(spark, sf0001, "search_stats"))
    assert dict(newest.dtypes)["written_at"] == "timestamp"
    assert newest.where("written_at is null").count() == 0
