"""Help for people who type: corrections of misspelt terms and completions of unfinished ones."""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens.operators.rankings import check_limit

# Two terms within k edits of each other become equal by deleting up to k characters in each, but the ways to do so
# grow with a power of the length. Only terms of up to this length are found like that, longer ones by equal parts.
SHORT_CHARS = 8


def term_counts(searches: DataFrame) -> DataFrame:
    """(search, count) of every term."""
    return searches.groupBy("search").agg(F.count(F.lit(1)).alias("count"))


def _deletions(term: Column, edits: int) -> Column:
    """``term`` with up to ``edits`` characters deleted, in every way."""

    def without_one(text: Column) -> Column:
        places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))

    found = F.array(term)
    for _ in range(edits):
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, without_one))))
    return found


def _parts(term: Column, edits: int, popular: bool) -> Column:
    """Hashes of a longer term without ``edits`` of its ``edits + 5`` equal parts, for every choice of parts.

    Edits touch at most ``edits`` parts; a near term has the others too, only
    moved. A rare term is cut by its own length. A popular one is cut like each
    rare term that may be near: there, the parts left out are longer or shorter
    by up to ``edits`` characters in all.
    """
    parts = edits + 5
    growths = product(range(-edits, edits + 1), repeat=edits) if popular else [(0,) * edits]
    # Each way: by how much the term is longer than the rare one, the parts to leave out, and how much each has grown.
    ways = [
        [sum(growth), *left_out, *growth]
        for growth in growths
        if sum(map(abs, growth)) <= edits
        for left_out in combinations(range(parts), edits)
    ]

    def rest(way: Column) -> Column:
        length = F.length(term) - way[0]
        left_out = [way[i + 1] for i in range(edits)]
        kept, begin, moved = [], F.lit(0), F.lit(0)
        for i, part in enumerate(left_out):
            end = F.floor(part * length / parts).cast("int") + moved
            kept.append(F.substring(term, begin + 1, end - begin))
            moved = moved + way[i + 1 + edits]
            begin = F.floor((part + 1) * length / parts).cast("int") + moved
        return F.xxhash64(length, *left_out, *kept, F.substring(term, begin + 1, F.length(term)))

    return F.transform(F.filter(F.lit(ways), lambda way: F.length(term) - way[0] > SHORT_CHARS), rest)


def index_keys(term: Column, edits: int, popular: bool) -> Column:
    """Numbers of which a rare and a popular term share at least one when they are within ``edits`` edits."""
    longest = SHORT_CHARS + edits * popular
    deletions = F.transform(_deletions(term, edits), lambda text: F.xxhash64(text))
    short = F.when(F.length(term) <= longest, deletions).otherwise(F.array().cast("array<bigint>"))
    return F.concat(short, _parts(term, edits, popular))


def spelling_corrections(terms: DataFrame, edits: int = 2, factor: int = 10) -> DataFrame:
    """For each term, the term within ``edits`` edits that is at least ``factor`` times as popular and was probably meant.

    ``terms`` has ``search`` and ``count``. An edit inserts, deletes or replaces
    one character. The correction is the nearest candidate, then the most
    searched, then the first in code-point order; terms without one have no row.
    """
    if edits < 0 or factor <= 1:
        raise ValueError("edits must not be negative and factor must be above 1")

    def indexed(side: DataFrame, popular: bool) -> DataFrame:
        return side.withColumn("key", F.explode(index_keys(F.col("search"), edits, popular)))

    favourites = indexed(terms.where(F.col("count") >= factor), popular=True).select(
        "key", F.col("search").alias("correction"), F.col("count").alias("correction_count")
    )
    near_length = F.abs(F.length("search") - F.length("correction")) <= edits
    far_more = F.col("correction_count") >= factor * F.col("count")
    met = indexed(terms, popular=False).join(favourites, "key").where(far_more & near_length)
    distance = F.levenshtein("search", "correction", edits)
    # A pair may meet by several keys; the best one is the same.
    best = F.min(F.struct("distance", (-F.col("correction_count")).alias("less"), "correction")).alias("best")
    return (
        met.withColumn("distance", distance)
        .where("distance >= 0")
        .groupBy("search", "count")
        .agg(best)
        .select("search", "count", "best.correction", "best.distance", (-F.col("best.less")).alias("correction_count"))
    )


def search_completions(terms: DataFrame, limit: int = 10) -> DataFrame:
    """For each beginning of a term, the ``limit`` most-searched terms that start with it.

    ``terms`` has ``search`` and ``count``. Each task keeps only ``limit`` terms
    of a prefix before they are shuffled, so a short prefix is no hot spot.
    """
    limit = check_limit(limit)
    lengths = F.sequence(F.lit(1), F.length("search"))
    order = Window.partitionBy("prefix").orderBy(F.desc("count"), "search")
    return (
        terms.where("search != ''")
        .select("search", "count", F.explode(lengths).alias("chars"))
        .select(F.substring("search", F.lit(1), F.col("chars")).alias("prefix"), "search", "count")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= limit)
        .select("prefix", "rank", "search", "count")
    )
