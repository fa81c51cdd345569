"""Approximate figures checked against exact brute-force counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from searchlens.functions.time import date_utc
from searchlens.operators import messages, sketches
from searchlens.sources.tables import read_messages


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_terms_per_day_within_five_percent(spark, request, folder):
    base = request.getfixturevalue(folder)
    events = messages.decode_messages(read_messages(spark, base), keep=("ingest_ts",))
    approx = {r.date: r.approx_terms for r in sketches.approx_distinct_terms_per_day(events).collect()}
    exact = {
        r.date: r.n
        for r in messages.valid_searches(events)
        .groupBy(date_utc(F.col("ingest_ts")).alias("date"))
        .agg(F.count_distinct("search").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n, day


def test_distinct_estimate_ignores_partitioning(spark, sf001):
    events = messages.decode_messages(read_messages(spark, sf001), keep=("ingest_ts",))
    one = sorted(tuple(r) for r in sketches.approx_distinct_terms_per_day(events.coalesce(1)).collect())
    many = sorted(tuple(r) for r in sketches.approx_distinct_terms_per_day(events.repartition(13)).collect())
    assert one == many


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_heavy_hitters_meet_their_bounds(spark, request, folder):
    base = request.getfixturevalue(folder)
    events = messages.decode_messages(read_messages(spark, base))
    valid = messages.valid_searches(events)
    n = valid.count()
    exact = {r.search: r["count"] for r in valid.groupBy("search").count().collect()}
    listed = {r.search: r.approx_count for r in sketches.heavy_hitters(events, 0.01).collect()}
    assert {s for s, c in exact.items() if c >= 0.01 * n} <= listed.keys()
    assert all(exact[s] >= 0.005 * n for s in listed)
    assert all(abs(listed[s] - exact[s]) <= 0.001 * n for s in listed)
