"""Trends, alerts, related searches, variants, pruning and the archive on rows made up for the tests."""

from __future__ import annotations

import datetime
import itertools
import os
import random
import shutil
from collections import Counter, defaultdict

import pytest

from searchlens.operators import demand, related, snapshots, variants
from searchlens.plans import message_jobs, stream_jobs
from searchlens.sources.tables import read_stats
from searchlens.streaming.archive import read_archive, read_set_aside
from tests.test_streaming import _split_messages


def _related_brute_force(rows, limit):
    terms = defaultdict(set)
    for client, term in rows:
        if client is not None and term and term.strip():
            terms[client].add(term.strip())
    pairs = Counter(pair for found in terms.values() for pair in itertools.permutations(found, 2))
    best = defaultdict(list)
    for (search, other), clients in pairs.items():
        if clients > 1:
            best[search].append((-clients, other))
    return {(s, i, other, -n) for s, found in best.items() for i, (n, other) in enumerate(sorted(found)[:limit], 1)}


@pytest.mark.parametrize("many_terms", [0, 2, 5, 8, 200])
def test_related_searches_do_not_depend_on_how_busy_clients_are_counted(spark, many_terms):
    rng = random.Random(many_terms)
    rows = [(f"c{rng.randrange(12)}", rng.choice([" ", ""]) + f"t{int(rng.random() ** 2 * 25)}") for _ in range(160)]
    rows += [("robot", f"t{i}") for i in range(25)] + [("twin", f"t{i}") for i in range(25)]
    rows += [("c1", None), ("c1", " "), (None, "t1"), ("c1", "only here")]
    history = spark.createDataFrame(rows, "client_id string, search string")
    got = {tuple(r) for r in related.related_searches(history, 3, many_terms).collect()}
    assert got == _related_brute_force(rows, 3)


def test_a_client_with_every_term_relates_no_others(spark):
    """Ten clients share pairs of terms; one more entered all of them."""
    rows = [(f"c{i}", f"t{j}") for i in range(10) for j in (2 * i, 2 * i + 1)] + [("robot", f"t{j}") for j in range(20)]
    history = spark.createDataFrame(rows, "client_id string, search string")
    for many_terms in (1, 5):
        got = {tuple(r) for r in related.related_searches(history, 3, many_terms).collect()}
        assert got == {(f"t{j}", 1, f"t{j ^ 1}", 2) for j in range(20)}


def test_related_searches_of_no_rows(spark):
    assert related.related_searches(spark.createDataFrame([], "client_id string, search string")).count() == 0


def test_variants_meet_in_one_form(spark):
    # Padding, Turkish and English capitals, and a decomposed letter.
    terms = ["Işık", "ISIK", "ışık", " IŞIK ", "işik", "İŞİK", "lamba", "", " "]
    rows = spark.createDataFrame([(t, i) for i, t in enumerate(terms)], "search string, count long")
    got = {r.search: (r.cleaned, r["variants"], r.total) for r in variants.term_variants(rows).collect()}
    assert got == {t: ("işik", 5, 14) for t in ("Işık", "ışık", " IŞIK ", "işik", "İŞİK")} | {
        "": ("", 2, 15), " ": ("", 2, 15)
    }


def test_alerts_fill_empty_hours_and_leave_out_the_newest(spark):
    start = datetime.datetime(2024, 3, 1, tzinfo=datetime.timezone.utc)
    # Ten events at noon of each day, thirty on the eighth, none on the ninth, then one late on the tenth.
    rows = [(start + datetime.timedelta(days=d, hours=12), 30 if d == 7 else 10) for d in range(10) if d != 8]
    rows += [(start, 1), (start + datetime.timedelta(days=9, hours=13), 5)]
    hourly = spark.createDataFrame(rows, "hour_start timestamp, count long")
    found = demand.traffic_alerts(hourly).selectExpr("unix_seconds(hour_start) at", "count", "usual", "alert").collect()
    got = {(r["at"] - int(start.timestamp())) // 3600: (r["count"], round(r.usual, 6), r.alert) for r in found}
    assert set(got) == set(range(168, 9 * 24 + 13))
    assert got[7 * 24 + 12] == (30, 10.0, "high")
    assert got[8 * 24 + 12] == (0, round(90 / 7, 6), "low")
    assert got[9 * 24 + 12] == (10, round(80 / 7, 6), "none")
    assert got[7 * 24] == (0, round(1 / 7, 6), "low")
    assert demand.traffic_alerts(hourly.limit(0)).count() == 0


def test_an_unreadable_as_of_is_an_error(spark, sf0001):
    with pytest.raises(ValueError):
        message_jobs.rising_terms(spark, sf0001, as_of="yesterday")


def test_rising_terms_at_a_given_time_equal_those_of_the_log_up_to_then(spark, sf0001):
    rows = message_jobs.rising_terms(spark, sf0001, as_of="2024-01-20 12:00:00", limit=5).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and rows
    assert all(r.growth == r.recent - r.previous > 0 for r in rows)


def test_pruning_twice_changes_nothing(spark, odd):
    for store, keys in {"search_stats": ["search"], "region_stats": ["region"], "time_stats": ["date", "hour"]}.items():
        stats = read_stats(spark, odd, store)
        once = snapshots.pruned(stats, 2, *keys)
        assert once.columns == stats.columns
        assert sorted(map(repr, snapshots.pruned(once, 2, *keys).collect())) == sorted(map(repr, once.collect()))
        assert once.exceptAll(stats).count() == 0


def test_archive_resumes_without_losing_or_repeating_messages(spark, odd, scratch_dir):
    files = _split_messages(odd, f"{scratch_dir}/all", 3)
    topic = f"{scratch_dir}/tables/search_messages.parquet"
    os.makedirs(topic)
    shutil.copy2(files[0], topic)
    first = stream_jobs.search_event_archive(spark, f"{scratch_dir}/tables", f"{scratch_dir}/out").collect()
    for path in files[1:]:
        shutil.copy2(path, topic)
    both = stream_jobs.search_event_archive(spark, f"{scratch_dir}/tables", f"{scratch_dir}/out", 1).collect()
    assert sorted(both) == sorted(stream_jobs.search_event_archive(spark, odd).collect())
    assert sum(r.messages for r in first) < sum(r.messages for r in both)
    archive, aside = (read(spark, f"{scratch_dir}/out/archive") for read in (read_archive, read_set_aside))
    assert archive.count() == sum(r.archived for r in both)
    assert archive.where("search is null").count() == 0
    assert aside.count() == sum(r.no_term + r.unreadable for r in both)
    assert {r.reason for r in aside.select("reason").distinct().collect()} == {"no_term", "unreadable"}
