"""Visits, paths, corrections and completions against brute-force versions."""

from __future__ import annotations

import datetime
import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from searchlens.operators import suggestions, visits
from searchlens.plans import submission_jobs

START = datetime.datetime(2024, 1, 1, 23, 0, tzinfo=datetime.timezone.utc)
SEARCHES = "event_id bigint, client_id bigint, received_at timestamp, search string"


def _searches(spark, rows):
    """Made-up searches from (client, minutes after START, term)."""
    made = [(i, client, START + datetime.timedelta(minutes=m), term) for i, (client, m, term) in enumerate(rows)]
    return spark.createDataFrame(made, SEARCHES)


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _corrections(counts: dict[str, int], edits: int, factor: int) -> set:
    found = set()
    for term, n in counts.items():
        popular = [(other, m) for other, m in counts.items() if m >= factor * n and abs(len(term) - len(other)) <= edits]
        near = [(d, -m, other, m) for other, m in popular if (d := _distance(term, other)) <= edits]
        if near:
            d, _, other, m = min(near)
            found.add((term, n, other, d, m))
    return found


def test_corrections_match_a_comparison_of_all_terms(spark, odd):
    terms = suggestions.term_counts(submission_jobs._searches(spark, odd))
    counts = {r.search: r["count"] for r in terms.collect()}
    want = _corrections(counts, 2, 10)
    assert len(want) > 100
    assert {tuple(r) for r in suggestions.spelling_corrections(terms).collect()} == want


@pytest.mark.parametrize("edits", [0, 1, 2, 3])
def test_corrections_of_made_up_terms(spark, edits):
    long = "a very long search for one particular thing"
    counts = {
        "şal": 100, "sal": 1, "şall": 10, "al": 2, "": 1, "a": 1, "x": 300, "xşal": 3, "lşa": 1, "😀al": 1, "şalşal": 5,
        long: 50, long[1:]: 1, long[:-2]: 2, "b" + long[1:-1]: 3, long[:20] + long[22:]: 1, "zz" + long: 1, long[2:] + "zz": 1,
    }
    terms = spark.createDataFrame(list(counts.items()), "search string, count bigint")
    got = {tuple(r) for r in suggestions.spelling_corrections(terms, edits).collect()}
    assert got == _corrections(counts, edits, 10)


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_corrections_around_the_length_where_the_index_changes(spark, edits):
    random = Random(edits)
    counts = {"".join(random.choices("abcd", k=random.randrange(5, 15))): random.choice([1, 2, 30]) for _ in range(500)}
    for term in list(counts)[:150]:  # near ones: a few characters deleted, inserted or replaced
        for _ in range(edits):
            i = random.randrange(len(term))
            term = term[:i] + random.choice(["", "a", "bc"]) + term[i + random.randrange(2):]
        counts.setdefault(term, 300)
    terms = spark.createDataFrame(list(counts.items()), "search string, count bigint")
    assert {tuple(r) for r in suggestions.spelling_corrections(terms, edits).collect()} == _corrections(counts, edits, 10)


def test_long_terms_have_few_rows_in_the_index(spark):
    terms = spark.createDataFrame([("a long and rarely searched term", 1), (None, 1), ("", 1)], "search string, count bigint")
    sizes = terms.select(F.size(suggestions.index_keys(F.col("search"), 2, popular=False))).collect()
    assert [r[0] for r in sizes] == [21, 0, 1]


def test_a_visit_goes_on_over_midnight_and_ends_after_the_gap(spark):
    rows = [(1, 0, "kazak"), (1, 29, "mavi kazak"), (1, 58, "mavi kazak"), (1, 87, "kazak mavi yün"), (1, 117, "priz")]
    rows += [(2, 59, "a"), (2, 60, "a b"), (2, 3000, "a b c"), (3, 1500, "a b"), (3, 1500, "b a  c")]
    got = {
        (r.client_id, tuple(r.terms), r.searches, r.refinements, round((r.ended_at - r.started_at).total_seconds() / 60))
        for r in visits.search_sessions(_searches(spark, rows)).collect()
    }
    assert got == {
        (1, ("kazak", "mavi kazak", "mavi kazak", "kazak mavi yün"), 4, 2, 87),
        (1, ("priz",), 1, 0, 0),
        (2, ("a", "a b"), 2, 1, 1),
        (2, ("a b c",), 1, 0, 0),
        (3, ("a b", "b a  c"), 2, 1, 0),
    }


def test_a_client_that_never_rests_has_one_visit(spark):
    rows = [(7, 20 * i, f"t{i % 3}") for i in range(300)]  # over four days
    (visit,) = visits.search_sessions(_searches(spark, rows)).collect()
    assert visit.searches == 300 and visit.terms == [f"t{i % 3}" for i in range(300)]
    assert visit.started_at.timestamp() == START.timestamp()


@pytest.mark.parametrize("gap", [1, 30, 800, 1440, 4000])
def test_visits_match_a_walk_through_each_client(spark, gap):
    random = Random(gap)
    rows = [(random.randrange(6), random.randrange(12_000), f"t{random.randrange(9)}") for _ in range(900)]
    rows += [(9, 60 * day + minute, "x") for day in range(0, 100, 12) for minute in (-gap, 0, 1, gap)]
    want, last = set(), {}
    for i, (client, minute, term) in sorted(enumerate(rows), key=lambda row: (row[1][1], row[0])):
        before_at, began, before = last.get(client, (None, None, None))
        if before_at is None or minute - before_at >= gap:
            began, before = minute, None
        want.add((i, began, before))
        last[client] = (minute, began, term)
    found = visits.with_visits(_searches(spark, rows), gap).collect()
    assert {(r.event_id, round((r.started_at.timestamp() - START.timestamp()) / 60), r.before) for r in found} == want


def test_searches_without_client_or_time_belong_to_no_visit(spark):
    rows = [(1, 7, START, "a"), (2, None, START, "b"), (3, 7, None, "c"), (4, 7, START + datetime.timedelta(minutes=5), "d")]
    found = visits.with_visits(spark.createDataFrame(rows, SEARCHES)).collect()
    assert {(r.event_id, r.before) for r in found} == {(1, None), (4, "a")}


def test_paths_match_an_enumeration(spark):
    made = ["abc", "abcb", "acb", "ab", "ba", "aab", "c", "c", "cab", "aa"]
    rows = [(client, minute, term) for client, visit in enumerate(made) for minute, term in enumerate(visit)]
    count = Counter()
    for visit in made:
        count.update({p for n in range(2, len(visit) + 1) for p in combinations(visit, n)})
    for share, least in ((0.0005, 2), (0.3, 3), (0.31, 4)):
        got = {tuple(r.path): r.sessions for r in visits.search_paths(_searches(spark, rows), share).collect()}
        assert got == {p: n for p, n in count.items() if n >= least}


def test_no_searches_give_no_rows(spark):
    empty = _searches(spark, [])
    terms = suggestions.term_counts(empty)
    for frame in (
        visits.search_sessions(empty), visits.search_paths(empty), visits.next_searches(empty),
        suggestions.spelling_corrections(terms), suggestions.search_completions(terms),
    ):
        assert frame.count() == 0


def test_a_term_without_steps_leans_on_the_common_ones(spark):
    rows = [(1, 0, "a"), (1, 1, "b"), (2, 0, "a"), (2, 1, "b"), (3, 0, "b"), (3, 1, "c"), (4, 0, "lone")]
    got = {(r.search, r.rank): (r.next, r.steps, round(r.probability, 6)) for r in visits.next_searches(_searches(spark, rows)).collect()}
    assert got["lone", 1] == ("b", 0, round(2 / 3, 6)) and got["lone", 2] == ("c", 0, round(1 / 3, 6))
    assert got["a", 1] == ("b", 2, round((2 + 5 * 2 / 3) / 7, 6))
    assert got["b", 1] == ("c", 1, round((1 + 5 / 3) / 6, 6)) and ("b", 2) not in got


@pytest.mark.parametrize("limit, weight", [(1, 5), (3, 0), (3, 5), (20, 2)])
def test_next_searches_match_a_ranking_of_all_pairs(spark, limit, weight):
    random = Random(limit)
    rows = [(client, minute, f"t{int(random.triangular(0, 12, 0))}") for client in range(40) for minute in range(4)]
    rows += [(100, 0, "lone")]
    steps = Counter((a[2], b[2]) for a, b in zip(rows, rows[1:]) if a[0] == b[0] and a[2] != b[2])
    reaching, leaving, total = Counter(), Counter(), steps.total()
    for (a, b), n in steps.items():
        reaching[b] += n
        leaving[a] += n
    want = set()
    for a in {term for _, _, term in rows}:
        scored = sorted((-(steps[a, b] * total + weight * reaching[b]), b) for b in reaching if b != a)
        for rank, (score, b) in enumerate([pair for pair in scored if pair[0]][:limit], 1):
            want.add((a, rank, b, steps[a, b], round(-score / total / (leaving[a] + weight), 9)))
    found = visits.next_searches(_searches(spark, rows), limit, weight).collect()
    assert {(r.search, r.rank, r.next, r.steps, round(r.probability, 9)) for r in found} == want


def test_next_searches_rank_all_candidates_after_one_shuffle_by_term(spark):
    plan = visits.next_searches(_searches(spark, [(1, 0, "a"), (1, 1, "b")]))._jdf.queryExecution().executedPlan().toString()
    above = plan.split("Union")[0]
    assert len(re.findall(r"Exchange hashpartitioning\(search#\d+, \d+\)", above)) == 1
    assert not re.search(r"hashpartitioning\(search#\d+, next#", above)


@pytest.mark.parametrize("wrong", [{"gap_minutes": 0}, {"weight": -1}, {"limit": 0}])
def test_wrong_parameters_are_refused(spark, wrong):
    with pytest.raises(ValueError):
        visits.next_searches(_searches(spark, []), **wrong)
