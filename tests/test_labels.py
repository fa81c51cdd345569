"""Display expressions: labels, shares, trimming."""

from __future__ import annotations

import datetime
from fractions import Fraction

import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from searchlens.functions import count_label, hour_label, share_pct, trim_space, turkish_day_label


def test_count_labels_round_half_up(spark):
    values = [0, 999, 1000, 1150, 1250, 999950, 1000000, 1049999, 1050000, 123456789]
    frame = spark.createDataFrame([(v,) for v in values], "v long")
    got = {r.v: r.label for r in frame.select("v", count_label(F.col("v")).alias("label")).collect()}
    assert got == {
        0: "0", 999: "999", 1000: "1.0K", 1150: "1.2K", 1250: "1.3K", 999950: "1000.0K",
        1000000: "1.0M", 1049999: "1.0M", 1050000: "1.1M", 123456789: "123.5M",
    }


def test_shares_round_half_up(spark):
    frame = spark.createDataFrame([(57, 80), (23, 80), (1, 8), (0, 0), (1, 3)], "v long, t long")
    got = [r.s for r in frame.select(share_pct(F.col("v"), F.col("t")).alias("s")).collect()]
    assert got == [71.3, 28.8, 12.5, 0.0, 33.3]


def test_turkish_day_and_hour_labels(spark):
    frame = spark.createDataFrame([(datetime.date(2024, 1, 5), 7), (datetime.date(2024, 2, 25), 23)], "d date, h int")
    got = frame.select(turkish_day_label(F.col("d")).alias("l"), hour_label(F.col("h")).alias("hl")).collect()
    assert [(r.l, r.hl) for r in got] == [("5 Oca", "07:00"), ("25 Şub", "23:00")]


def test_trim_unicode_space(spark):
    # Made-up search-box input padded with assorted white space.
    cases = {
        "  kışlık mont  ": "kışlık mont",
        "\tçanta\n": "çanta",
        " saat　": "saat",
        "﻿mont": "mont",
        "   ": "",
        "iç  ic": "iç  ic",
        "KIŞLIK": "KIŞLIK",
        "\u0085x ": "x",
    }
    frame = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in frame.select("s", trim_space(F.col("s")).alias("t")).collect()}
    assert got == cases


def _half_up_tenths(numerator: int, denominator: int) -> int:
    """round_half_up(10 * numerator / denominator), exactly, with fractions."""
    q = Fraction(10 * numerator, denominator)
    return int(q + Fraction(1, 2)) if q >= 0 else -int(-q + Fraction(1, 2))


def _label(v: int) -> str:
    if v < 1000:
        return str(v)
    unit, suffix = (1000, "K") if v < 1000000 else (1000000, "M")
    t = _half_up_tenths(v, unit)
    return f"{t // 10}.{t % 10}{suffix}"


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**12), st.integers(0, 10**12)), min_size=1, max_size=40))
def test_labels_and_shares_match_exact_arithmetic(spark, pairs):
    frame = spark.createDataFrame(pairs, "v long, t long")
    rows = frame.select("v", "t", count_label(F.col("v")).alias("l"), share_pct(F.col("v"), F.col("t")).alias("s")).collect()
    for r in rows:
        assert r.l == _label(r.v)
        want = _half_up_tenths(100 * r.v, r.t) / 10 if r.t > 0 else 0.0
        assert r.s == want


SPACES = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2005\u200a\u2028\u2029\u202f\u205f\u3000\ufeff"


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(SPACES + "a\u0130\u0131 \u015f\u200b\x1f"), max_size=8), min_size=1, max_size=40))
def test_trim_matches_the_unicode_white_space_property(spark, texts):
    edge = r"[\p{White_Space}\p{Z}\uFEFF]+"
    want = [regex.sub(rf"^{edge}|{edge}$", "", t) for t in texts]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = [r.t for r in frame.select("i", trim_space(F.col("s")).alias("t")).orderBy("i").collect()]
    assert got == want
