"""Search-box submissions: cleaning, recent searches, publishing."""

from __future__ import annotations

import datetime
import unicodedata

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from searchlens.operators import history, messages
from searchlens.sources.tables import read_history

UTC = datetime.timezone.utc


def _is_space(ch: str) -> bool:
    return ch in "\t\n\x0b\x0c\r\x85\ufeff" or unicodedata.category(ch).startswith("Z")


def _python_trim(text: str) -> str:
    """Brute-force trim over the same character set, one character at a time."""
    start, end = 0, len(text)
    while start < end and _is_space(text[start]):
        start += 1
    while end > start and _is_space(text[end - 1]):
        end -= 1
    return text[start:end]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_recent_searches_match_brute_force(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = pq.read_table(f"{base}/search_history.parquet").to_pylist()
    by_client = {}
    for r in rows:
        if r["search"] is None:
            continue
        text = _python_trim(r["search"])
        if text:
            by_client.setdefault(r["client_id"], []).append((r["entered_at"], text, r["region"]))
    want = set()
    for client, entries in by_client.items():
        entries.sort(key=lambda e: (-e[0].timestamp(), e[1], e[2] if e[2] is not None else "\U0010ffff"))
        for pos, (ts, text, region) in enumerate(entries[:20], start=1):
            want.add((client, pos, text, region, ts.astimezone(UTC)))
    got = {
        (r.client_id, r.position, r.search, r.region, r.entered_at.astimezone(UTC))
        for r in history.recent_searches(read_history(spark, base)).collect()
    }
    assert got == want


def test_clean_history_drops_blank_and_null(spark):
    # Made-up submissions with assorted padding.
    rows = [("c1", " saat ", "Ordu"), ("c1", "　", "Ordu"), ("c2", None, "Ordu"), ("c2", "﻿Mont", "Ordu"), ("c2", "a  b", "Ordu")]
    frame = spark.createDataFrame(
        [(c, datetime.datetime(2024, 1, 1, tzinfo=UTC), s, r, "03:00:00") for c, s, r in rows],
        "client_id string, entered_at timestamp, search string, region string, shown_time string",
    )
    assert sorted(r.search for r in history.clean_history_terms(frame).collect()) == ["Mont", "a  b", "saat"]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_published_messages_decode_back(spark, request, folder):
    base = request.getfixturevalue(folder)
    hist = read_history(spark, base)
    published = history.publish_search_events(hist)
    assert published.count() == hist.count()
    decoded = messages.decode_messages(
        published.select(F.col("value").cast("binary").alias("value"), "client_id", "entered_at"),
        keep=("client_id", "entered_at"),
    )
    text = F.date_format(F.col("entered_at"), "yyyy-MM-dd HH:mm:ss")
    wrong = decoded.join(hist.select("client_id", "entered_at", F.col("search").alias("s0"), F.col("region").alias("r0")),
                         ["client_id", "entered_at"]).where(
        ~F.col("search").eqNullSafe(F.col("s0")) | ~F.col("region").eqNullSafe(F.col("r0"))
        | (F.col("timestamp") != text) | (F.col("current_ts") != text)
    )
    assert wrong.count() == 0


def test_utc_text_in_the_hour_that_summer_time_repeats(spark):
    from searchlens.functions.time import iso_utc_text

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        instant = F.timestamp_seconds(F.lit(1730626200))  # 2024-11-03 09:30 UTC, the second 01:30 there
        assert spark.range(1).select(iso_utc_text(instant)).first()[0] == "2024-11-03T09:30:00.000000Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_trimming_long_inner_space_is_fast(spark):
    import time

    from searchlens.functions.text import trim_space

    text = " a" + " " * 40_000 + "b \n"
    frame = spark.createDataFrame([(text,)], "t string")
    start = time.perf_counter()
    assert frame.select(trim_space(F.col("t"))).first()[0] == text.strip()
    assert time.perf_counter() - start < 3
