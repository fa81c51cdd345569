"""Stored summaries and forecasts against exact figures of the same messages."""

from __future__ import annotations

import datetime

import pytest

from searchlens.operators import forecast, summaries
from searchlens.plans import message_jobs
from tests.oracle import duckdb_over

UTC = datetime.timezone.utc
VALID = message_jobs.DECODED_MESSAGES_SQL


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_top_terms_of_a_period_are_within_their_bounds(spark, request, folder):
    base = request.getfixturevalue(folder)
    start, end = datetime.datetime(2024, 1, 9, 5, tzinfo=UTC), datetime.datetime(2024, 1, 12, 1, tzinfo=UTC)
    exact = dict(
        duckdb_over(base).execute(
            VALID + "SELECT search, count(*) FROM valid WHERE ingest_ts >= $1 AND ingest_ts < $2 GROUP BY search", [start, end]
        ).fetchall()
    )
    total, least = sum(exact.values()), sorted(exact.values(), reverse=True)[14]
    got = {r.search: r.approx_count for r in message_jobs.top_terms_of_period(spark, base, start, end, 15).collect()}
    assert len(got) == 15
    assert all(abs(n - exact[term]) <= 0.001 * total and exact[term] >= least - 0.002 * total for term, n in got.items())
    assert {term for term, n in exact.items() if n > least + 0.002 * total} <= set(got)


def test_a_period_without_hours_has_no_terms(spark, sf0001):
    moments = [datetime.datetime(2030, 1, day, tzinfo=UTC) for day in (1, 2)]
    assert message_jobs.top_terms_of_period(spark, sf0001, *moments).count() == 0
    with pytest.raises(ValueError):
        message_jobs.top_terms_of_period(spark, sf0001, moments[0].replace(minute=5), moments[1])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_delay_percentiles_hold_their_ranks(spark, request, folder):
    base = request.getfixturevalue(folder)
    days = (datetime.date(2024, 1, 3), datetime.date(2024, 1, 20))
    delays = {None: []}
    for date, seconds in duckdb_over(base).sql(
        VALID + f"""SELECT CAST(timezone('UTC', ingest_ts) AS DATE) AS date,
            (epoch_us(ingest_ts) - epoch_us({message_jobs.EVENT_TIME_SQL})) / 1000000 AS seconds
        FROM valid WHERE seconds IS NOT NULL"""
    ).fetchall():
        delays.setdefault(date, []).append(seconds)
        if days[0] <= date <= days[1]:
            delays[None].append(seconds)
    rows = message_jobs.delivery_delays(spark, base, *days).collect()
    assert {r.date: r.events for r in rows} == {date: len(found) for date, found in delays.items()}
    for r in rows:
        found = delays[r.date]
        for p, value in ((50, r.p50), (95, r.p95), (99, r.p99)):
            assert 100 * sum(s < value for s in found) <= (p + 0.5) * len(found)
            assert 100 * sum(s <= value for s in found) >= (p - 0.5) * len(found)


def test_days_without_delays(spark, sf0001):
    rows = message_jobs.delivery_delays(spark, sf0001, datetime.date(2030, 1, 1), datetime.date(2030, 1, 2)).collect()
    (none,) = [r for r in rows if r.date is None]
    assert (none.events, none.p50, none.p95, none.p99) == (0, None, None, None)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_shared_vocabulary_is_near_the_exact_overlap(spark, request, folder):
    base = request.getfixturevalue(folder)
    terms = {}
    for region, search in duckdb_over(base).sql(VALID + "SELECT DISTINCT region, search FROM valid WHERE region IS NOT NULL").fetchall():
        terms.setdefault(region, set()).add(search)
    rows = message_jobs.shared_vocabulary(spark, base).collect()
    assert {(r.region_a, r.region_b) for r in rows} == {(a, b) for a in terms for b in terms if a < b}
    for r in rows:
        a, b = terms[r.region_a], terms[r.region_b]
        assert abs(r.all_terms - len(a | b)) <= 0.05 * len(a | b)
        assert abs(r.shared_terms - len(a & b)) <= 0.05 * len(a | b)


def test_large_vocabularies_are_estimated(spark):
    ids = spark.range(120_000).selectExpr("id % 2 = 0 or id < 40000 as a", "id % 2 = 1 or id < 40000 as b", "cast(id as string) search")
    events = ids.selectExpr("search", "explode(filter(array(if(a, 'a', null), if(b, 'b', null)), r -> r is not null)) region")
    (row,) = summaries.shared_vocabulary(summaries.region_vocabularies(events)).collect()
    assert abs(row.all_terms - 120_000) <= 6000 and abs(row.shared_terms - 40_000) <= 6000


def _hourly(spark, counts: list[int]):
    start = datetime.datetime(2024, 1, 1, 5, tzinfo=UTC)
    rows = [(start + datetime.timedelta(hours=i), n) for i, n in enumerate(counts) if n]
    return spark.createDataFrame(rows, "hour_start timestamp, count bigint")


def test_forecast_of_a_daily_cycle(spark):
    hours = 24 * 15 + 7
    noise = [(i * 7919) % 23 for i in range(hours + 1)]
    counts = [(100 + 10 * (i % 24) if i % 24 else 0) + noise[i] * (i % 24 > 0) for i in range(hours + 1)]
    counts[0] = 5
    rows = sorted(forecast.hourly_forecast(_hourly(spark, counts)).collect())
    assert len(rows) == 8 * 24
    done, ahead = rows[: 7 * 24], rows[7 * 24 :]
    assert [r["count"] for r in done] == counts[hours - 7 * 24 : hours]
    assert all(r["count"] is None and r.error is None and r.forecast >= 0 for r in ahead)
    repeated = [abs(counts[i] - counts[i - 24]) for i in range(hours - 7 * 24, hours)]
    assert sum(abs(r.error) for r in done) <= sum(repeated)

    # Later counts never change a forecast.
    changed = counts[: hours - 24] + [9999] * 24 + counts[-1:]
    again = sorted(forecast.hourly_forecast(_hourly(spark, changed)).collect())
    assert [r.forecast for r in again[: 7 * 24]] == [r.forecast for r in done]


def test_forecast_needs_fourteen_days(spark):
    assert forecast.hourly_forecast(_hourly(spark, [1] * (14 * 24))).count() == 0
    assert forecast.hourly_forecast(_hourly(spark, [1] * (14 * 24 + 1))).count() == 8 * 24
    assert forecast.hourly_forecast(_hourly(spark, [])).count() == 0
