"""Operators over snapshot stores: newest snapshot, rankings, trends, reports."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from searchlens.operators import rankings, reports, snapshots, trends
from searchlens.schemas import REGION_STATS_SCHEMA, SEARCH_STATS_SCHEMA, TIME_STATS_SCHEMA

STAMP = "2024-01-01T00:00:00Z"


@pytest.fixture()
def two_batches(spark):
    rows = [("d1", "a", 2, 0), ("d2", "b", 1, 0), ("d3", "a", 5, 1), ("d4", "b", 3, 1), ("d5", "c", 1, 1)]
    return spark.createDataFrame([r + (STAMP,) for r in rows], SEARCH_STATS_SCHEMA)


@pytest.fixture()
def regions(spark):
    rows = [("İstanbul", 57), (None, 30), ("Ankara", 23), ("", 5), ("Ordu", 0)]
    return spark.createDataFrame([(f"d{i}", r, c, 3, STAMP) for i, (r, c) in enumerate(rows)], REGION_STATS_SCHEMA)


def test_newest_snapshot_and_replays(spark, two_batches):
    replayed = two_batches.unionByName(
        spark.createDataFrame([("d9", "a", 5, 1, "2024-01-01T00:00:01Z")], SEARCH_STATS_SCHEMA)
    )
    snap = snapshots.newest_snapshot(replayed, "search")
    assert sorted((r.search, r["count"], r.batch_id) for r in snap.collect()) == [("a", 5, 1), ("b", 3, 1), ("c", 1, 1)]


def test_newest_first_runs_into_older_batches(spark, two_batches):
    versions = snapshots.deduplicated_versions(two_batches, "search")
    rows = rankings.newest_first(versions, "search", 10).collect()
    assert [(r.position, r.search, r["count"], r.batch_id) for r in rows] == [
        (1, "a", 5, 1), (2, "b", 3, 1), (3, "c", 1, 1), (4, "a", 2, 0), (5, "b", 1, 0)
    ]


def test_batch_figures(spark, two_batches):
    assert reports.avg_per_batch(two_batches).collect()[0].overall_avg == 2.25
    assert reports.distinct_value(two_batches, "search").collect()[0].value == 3
    assert reports.distinct_value(two_batches, "batch_id").collect()[0].value == 2
    assert reports.row_count(two_batches).collect()[0].value == 5
    # Summed as per-batch deltas, a gives 7; as a snapshot it is 5 (never sum versions).
    totals = {r.search: r.total_count for r in reports.totals_by(two_batches, "search").collect()}
    assert totals == {"a": 7, "b": 4, "c": 1}
    snap = snapshots.newest_snapshot(two_batches, "search")
    assert snapshots.snapshot_total(snap).collect()[0].value == 9
    assert [tuple(r) for r in reports.total_for_term(snap, "a").collect()] == [("a", 5)]
    assert reports.total_for_term(snap, "z").count() == 0


def test_distinct_regions_counts_null(regions):
    assert reports.distinct_value(regions, "region").collect()[0].value == 5


def test_region_leaderboard_hides_after_the_cut(regions):
    snap = snapshots.newest_snapshot(regions, "region")
    board = [tuple(r) for r in rankings.leaderboard(snap, "region").collect()]
    assert board == [(1, "İstanbul", 57, "57", 71.3), (2, "Ankara", 23, "23", 28.8)]
    two = [tuple(r) for r in rankings.leaderboard(snap, "region", limit=2).collect()]
    assert two == [(1, "İstanbul", 57, "57", 100.0)]


def test_top_k_breaks_ties_by_key_and_nulls_last(spark):
    rows = [("b", 5), ("a", 5), (None, 5), ("c", 7)]
    frame = spark.createDataFrame([(f"d{i}", k, c, 0, STAMP) for i, (k, c) in enumerate(rows)], REGION_STATS_SCHEMA)
    top = rankings.top_k(frame, "region", 3).collect()
    assert [(r.region, r.rank) for r in top] == [("c", 1), ("a", 2), ("b", 3)]


def test_limit_must_be_positive(regions):
    with pytest.raises(ValueError):
        rankings.top_k(regions, "region", 0)


def test_dashboard_keeps_null_keys(spark, two_batches, regions):
    now = F.lit(datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc))
    board = rankings.dashboard(
        snapshots.newest_snapshot(two_batches, "search"), snapshots.newest_snapshot(regions, "region"), now=now
    ).collect()
    assert len(board) == 8
    assert (None in [r.name for r in board if r.panel == "regionDistribution"])
    assert len({r.last_updated for r in board}) == 1


def test_summary_and_empty_tables(spark, two_batches, regions):
    s = reports.summary(snapshots.newest_snapshot(two_batches, "search"), snapshots.newest_snapshot(regions, "region"))
    assert tuple(s.collect()[0]) == (9, 3, 5, True)
    empty_s = spark.createDataFrame([], SEARCH_STATS_SCHEMA)
    empty_r = spark.createDataFrame([], REGION_STATS_SCHEMA)
    e = reports.summary(snapshots.newest_snapshot(empty_s, "search"), snapshots.newest_snapshot(empty_r, "region"))
    assert tuple(e.collect()[0]) == (0, 0, 0, False)
    assert reports.avg_per_batch(empty_s).collect()[0].overall_avg is None
    assert rankings.top_k(snapshots.newest_snapshot(empty_s, "search"), "search").count() == 0
    assert reports.batch_report(snapshots.newest_snapshot(empty_s, "search"), snapshots.newest_snapshot(empty_r, "region")).count() == 0


def test_batch_report_shapes(spark, two_batches, regions):
    report = reports.batch_report(snapshots.newest_snapshot(two_batches, "search"), snapshots.newest_snapshot(regions, "region"))
    rows = report.collect()
    assert len(rows) == 8
    assert sum(r.report_type == "all_time_top_searches" for r in rows) == 3
    assert any(r.search is None and r.region is None for r in rows)


@pytest.fixture()
def eight_dates(spark):
    rows = [
        ("2024-02-23", 10, 1), ("2024-02-24", 10, 2), ("2024-02-25", 10, 3), ("2024-02-26", 0, 4),
        ("2024-02-27", 23, 5), ("2024-02-29", 10, 6), ("2024-03-01", 10, 7), ("2024-03-01", 14, 8),
        ("2024-03-02", 10, 9),
    ]
    frame = spark.createDataFrame([(f"d{i}", h, d, c, 4, STAMP) for i, (d, h, c) in enumerate(rows)], TIME_STATS_SCHEMA)
    return snapshots.newest_time_snapshot(frame)


def test_hourly_profile(eight_dates):
    rows = {r.hour: (r.label, r["count"]) for r in trends.hourly_profile(eight_dates).collect()}
    assert len(rows) == 24
    assert rows[0] == ("00:00", 4) and rows[10] == ("10:00", 28) and rows[14] == ("14:00", 8) and rows[23] == ("23:00", 5)
    assert rows[5] == ("05:00", 0)


def test_daily_trend_filters_to_the_window(eight_dates):
    rows = trends.daily_trend(eight_dates, "2024-03-02 10:30:00").orderBy("date").collect()
    assert [r["count"] for r in rows] == [3, 4, 5, 0, 6, 15, 9]
    assert rows[0].label == "25 Şub" and rows[-1].label == "2 Mar"


def test_trailing_hours(eight_dates):
    rows = trends.trailing_hours(eight_dates, "2024-03-02 10:30:00").orderBy("date", "hour").collect()
    assert len(rows) == 24
    assert (rows[0].date, rows[0].hour) == (datetime.date(2024, 3, 1), 11)
    assert (rows[-1].date, rows[-1].hour, rows[-1]["count"]) == (datetime.date(2024, 3, 2), 10, 9)
    assert {(r.hour, r["count"]) for r in rows if r["count"]} == {(14, 8), (10, 9)}


def test_bucket_lookups(eight_dates):
    assert [(r.hour, r["count"]) for r in trends.hours_of_date(eight_dates, "2024-03-01").orderBy("hour").collect()] == [(10, 7), (14, 8)]
    assert [r["count"] for r in trends.latest_buckets(eight_dates, 2).orderBy("position").collect()] == [9, 8]
    whole = trends.latest_buckets(eight_dates, None).orderBy("position").collect()
    assert [r.position for r in whole] == list(range(1, 10))


def test_empty_series_fill_with_zeros(spark):
    empty = snapshots.newest_time_snapshot(spark.createDataFrame([], TIME_STATS_SCHEMA))
    assert [r["count"] for r in trends.hourly_profile(empty).collect()] == [0] * 24
    assert [r["count"] for r in trends.daily_trend(empty, "2024-01-30 23:59:59").collect()] == [0] * 7


def test_snapshot_versions_audit(spark):
    rows = [
        ("d1", "a", 2, 0, "2024-01-01T00:00:01Z"),
        ("d2", "a", 2, 0, "2024-01-01T00:00:00.500Z"),
        ("d3", "b", 1, 0, "2024-01-01T00:00:00.250000Z"),
    ]
    audit = snapshots.snapshot_versions(spark.createDataFrame(rows, SEARCH_STATS_SCHEMA), "search").collect()[0]
    assert (audit.rows, audit.keys, audit.total, audit.copies) == (3, 2, 3, 2)
    utc = datetime.timezone.utc
    assert audit.first_written.astimezone(utc) == datetime.datetime(2024, 1, 1, 0, 0, 0, 250000, tzinfo=utc)
    assert audit.last_written.astimezone(utc) == datetime.datetime(2024, 1, 1, 0, 0, 1, tzinfo=utc)


def test_stores_read_from_other_file_formats(spark, odd, scratch_dir):
    from searchlens.sources.tables import read_stats

    stored = read_stats(spark, odd, "region_stats")
    stored.write.json(f"{scratch_dir}/region_stats.json")
    again = read_stats(spark, scratch_dir, "region_stats", fmt="json")
    assert again.schema == stored.schema
    assert again.exceptAll(stored).count() == 0 and stored.exceptAll(again).count() == 0


def test_whole_series_numbering_equals_one_global_order(spark):
    rows = [(datetime.date(2024, 1, d), h, d * 100 + h) for d in (3, 1, 2) for h in (5, 0, 23)] + [(None, 4, 7)]
    series = spark.createDataFrame(rows, "date date, hour int, count long")
    got = [(r.position, r.date, r.hour) for r in trends.latest_buckets(series, None).orderBy("position").collect()]
    ordered = sorted(rows, key=lambda r: (r[0] is None, -(r[0].toordinal() if r[0] else 0), -r[1]))
    assert got == [(i, d, h) for i, (d, h, _) in enumerate(ordered, start=1)]
