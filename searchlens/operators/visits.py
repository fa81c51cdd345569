"""Visits: each client's searches in the order in which they arrived.

A visit ends when a client stays away for the gap between visits. One client
may make a large share of all searches, so no step sorts everything a client
did: searches are put in order within a client's day, and one row per client
and day carries over what was still open at midnight.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens.functions.text import trim_space
from searchlens.functions.time import date_utc
from searchlens.operators.rankings import check_limit

GAP_MINUTES = 30
DAY_MICROS = 24 * 3600 * 1_000_000
# Unicode white space between the words of a term.
WORD_SPACE = r"[\x{0009}-\x{000D}\x{0085}\p{Z}]+"


def first_searches(submissions: DataFrame) -> DataFrame:
    """(event_id, client_id, received_at, search): each submission once, as first delivered, with its trimmed term.

    Submissions without a term, or with a blank one, are left out.
    """
    delivery = F.struct("received_at", "client_id", "search")
    first = submissions.groupBy("event_id").agg(F.min(delivery).alias("first"))
    return first.select(
        "event_id", "first.client_id", "first.received_at", trim_space(F.col("first.search")).alias("search")
    ).where("search != ''")


def _away(later: Column, earlier: Column, gap_minutes: int) -> Column:
    """Whether ``later`` comes a whole gap or more after ``earlier``."""
    return F.unix_micros(later) - F.unix_micros(earlier) >= gap_minutes * 60_000_000


def with_visits(searches: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """``searches`` with ``started_at``, when their visit began, and ``before``, the visit's search right before.

    ``before`` is null for the first search of a visit. Searches are ordered by
    ``received_at``, then ``event_id``.
    """
    if gap_minutes < 1:
        raise ValueError("gap_minutes must be at least 1")
    in_day = Window.partitionBy("client_id", "day").orderBy("received_at", "event_id")
    received_at, last = F.col("received_at"), F.col("last")
    rows = (
        searches.withColumn("day", date_utc(received_at))
        .where("client_id is not null and day is not null")
        .withColumn("last", F.struct(*[F.lag(c).over(in_day).alias(c) for c in ("received_at", "search")]))
        .withColumn("new", F.when(_away(received_at, last["received_at"], gap_minutes), received_at))
        .withColumn("begun", F.last("new", ignorenulls=True).over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("first_at", F.first("received_at").over(in_day))
    )

    # A visit goes on over midnight only between searches less than a gap away from it.
    gap, time_of_day = gap_minutes * 60_000_000, F.pmod(F.unix_micros(received_at), F.lit(DAY_MICROS))
    by_day = Window.partitionBy("client_id").orderBy("day")
    eve = F.col("eve")
    opens = F.coalesce(_away(F.col("earliest"), eve["received_at"], gap_minutes), F.lit(True))
    carried_over = (
        rows.where((time_of_day < gap) | (time_of_day > DAY_MICROS - gap))
        .groupBy("client_id", "day")
        .agg(
            F.min("received_at").alias("earliest"),
            F.max(F.struct("received_at", "event_id", "search")).alias("end"),
            F.min("first_at").alias("first_at"),
            F.max("begun").alias("newest"),
        )
        .withColumn("eve", F.lag("end").over(by_day))
        .withColumn("opens", opens)
        .withColumn("newest", F.coalesce("newest", F.when(F.col("opens"), F.col("first_at"))))
        .withColumn("open", F.last("newest", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1)))
        .where("not opens")
        .select("client_id", "day", F.col("open").alias("carried"), eve["search"].alias("eve"))
    )
    before = F.when(last["received_at"].isNull(), eve).when(F.col("new").isNull(), last["search"])
    # The searches lie in this order already. One kind of join also lets queries that use the visits twice share them.
    return rows.join(carried_over.hint("merge"), ["client_id", "day"], "left").select(
        *[F.col(f"`{c}`") for c in searches.columns],
        F.coalesce("begun", "carried", "first_at").alias("started_at"),
        before.alias("before"),
    )


def _refines(term: Column, before: Column) -> Column:
    """Whether ``term`` has every word of ``before`` and at least one other."""
    new, old = F.split(term, WORD_SPACE), F.split(before, WORD_SPACE)
    return (F.size(F.array_except(old, new)) == 0) & (F.size(F.array_except(new, old)) > 0)


def search_sessions(searches: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per visit: its client, first and last search, their number, the terms in order and the refinements.

    A refinement is a search that adds words to the one right before it.
    """
    ordered = F.array_sort(F.collect_list(F.struct("received_at", "event_id", "search")))
    return (
        with_visits(searches, gap_minutes)
        .groupBy("client_id", "started_at")
        .agg(
            F.max("received_at").alias("ended_at"),
            F.count(F.lit(1)).alias("searches"),
            ordered["search"].alias("terms"),
            F.count_if(_refines(F.col("search"), F.col("before"))).alias("refinements"),
        )
    )


def search_paths(searches: DataFrame, share: float = 0.0005, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Sequences of two or more terms that at least ``share`` of all visits, and at least two, went through.

    Other searches may lie between the terms of a ``path``; ``sessions`` is the
    number of visits that contain it.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    visits = search_sessions(searches, gap_minutes).select(
        F.transform("terms", lambda term: F.array(term)).alias("sequence")
    )
    visits.persist()
    try:
        total, longest = visits.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("sequence")), F.lit(0))).first()
        least = max(2, math.ceil(Decimal(str(share)) * total))
        # PrefixSpan rounds the product of its support and the number of sequences up; half a visit less makes that exact.
        support = (least - 0.5) / max(total, 1)
        if support > 1:
            return visits.sparkSession.createDataFrame([], "path array<string>, sessions bigint")
        found = PrefixSpan(minSupport=support, maxPatternLength=max(longest, 1)).findFrequentSequentialPatterns(visits)
        path = F.flatten("sequence").alias("path")
        return found.select(path, F.col("freq").alias("sessions")).where(F.size("path") > 1)
    finally:
        visits.unpersist()


def next_searches(
    searches: DataFrame, limit: int = 5, weight: int = 5, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """For each term, the ``limit`` other terms that most probably follow it in a visit.

    The steps seen from a term are mixed with ``weight`` steps that follow the
    overall shares of all terms, so a rare term leans on what is common.
    """
    limit = check_limit(limit)
    if weight < 0:
        raise ValueError("weight must not be negative")
    visited = with_visits(searches, gap_minutes)
    steps = (
        visited.where("before != search")
        .groupBy(F.col("before").alias("search"), F.col("search").alias("next"))
        .agg(F.count(F.lit(1)).alias("steps"))
    )
    leaving = steps.groupBy("search").agg(F.sum("steps").alias("leaving"))
    reaching = steps.groupBy("next").agg(F.sum("steps").alias("reaching"))
    total = steps.agg(F.sum("steps")).scalar()
    # What never followed a term ranks by its overall share, so the most common terms are the only ones to consider.
    common = (
        reaching.orderBy(F.desc("reaching"), "next")
        .limit(limit + 1)
        .agg(F.collect_list(F.struct("next", "reaching")))
        .scalar()
    )
    seen = steps.join(reaching, "next").select("search", "next", "steps", "reaching")
    unseen = (
        searches.select("search")
        .distinct()
        .select("search", F.inline(common))
        .select("search", "next", F.lit(0).cast("long").alias("steps"), "reaching")
        .where("next != search")
    )
    # Whole numbers, so that equal probabilities are equal exactly.
    likelihood = F.col("steps").cast("decimal(19,0)") * total + F.col("reaching") * F.lit(weight)
    order = Window.partitionBy("search").orderBy(F.desc("likelihood"), "next")

    def likeliest(candidates: DataFrame, most: int) -> DataFrame:
        return candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    # A common term that was also seen comes twice, without its steps right behind or further down. As ``common``
    # has limit + 1 terms, the first 2 * limit + 1 rows hold the answer, and tasks send no more of a term.
    listed = likeliest(seen.union(unseen).withColumn("likelihood", likelihood).where("likelihood > 0"), 2 * limit + 1)
    ahead = F.collect_list("next").over(order.rowsBetween(Window.unboundedPreceding, -1))
    ranked = likeliest(listed.withColumn("ahead", ahead).where(~F.array_contains("ahead", F.col("next"))), limit)
    share = F.col("reaching") / total
    probability = (F.col("steps") + weight * share) / (F.coalesce("leaving", F.lit(0)) + weight)
    return ranked.join(leaving, "search", "left").select(
        "search", "rank", "next", "steps", probability.alias("probability")
    )
