"""Related searches: the terms that the same clients searched for.

Pairing every client's terms takes the square of their number, which a robot
with most of the vocabulary makes impossible. Clients with many terms are
therefore never expanded into pairs: they are listed beside each of their
terms, and two terms share the clients that both lists hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlens.functions.text import trim_space
from searchlens.operators.rankings import check_limit

# Clients with more different terms than this are not expanded into pairs.
MANY_TERMS = 200


def _ranked(pairs: DataFrame, key: str, limit: int) -> DataFrame:
    """For each ``key``, its ``limit`` related terms with the most clients, numbered in ``rank``."""
    order = Window.partitionBy(key).orderBy(F.col("clients").desc(), F.col("related"))
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)


def _pairs_of_busy_clients(busy: DataFrame, limit: int) -> DataFrame:
    """(search, related, clients) from ``busy`` (search, clients) alone, enough of them for the best ``limit``.

    Terms with the same list of clients are equally related to any other term,
    so of each list only the first terms in order can be among the best. One
    more than ``limit`` is kept, since a term is not related to itself.
    """
    several = busy.where(F.size("busy") > 1)
    in_order = Window.partitionBy("busy").orderBy("search")
    firsts = several.withColumn("place", F.row_number().over(in_order)).where(F.col("place") <= limit + 1)
    firsts = firsts.select(F.col("busy").alias("other"), F.col("search").alias("related"))
    lists = several.select("busy").distinct().select("busy", F.explode("busy").alias("client"))
    # Lists that share two clients still share one when each is without its most common client.
    common = lists.groupBy("client").agg(F.count(F.lit(1)).alias("n"))
    by_count = F.sort_array(F.collect_list(F.struct("n", "client")))
    ranked = lists.join(common, "client").groupBy("busy").agg(by_count.alias("ranked"))
    rarer = ranked.select("busy", F.explode(F.slice("ranked", 1, F.size("ranked") - 1)["client"]).alias("client"))
    shared = (
        rarer.join(rarer.withColumnRenamed("busy", "other"), "client")
        .select("busy", "other")
        .distinct()
        .withColumn("clients", F.size(F.array_intersect("busy", "other")))
        .where("clients > 1")
    )
    best = _ranked(shared.join(firsts, "other"), "busy", limit + 1).select("busy", "related", "clients")
    return several.join(best, "busy").where("search != related").select("search", "related", "clients")


def related_searches(history: DataFrame, limit: int = 5, many_terms: int = MANY_TERMS) -> DataFrame:
    """For each trimmed term, the ``limit`` terms that most of its clients also entered.

    ``clients`` is the number of clients that entered both, at least 2; ties are
    in code-point order. Blank terms are ignored. ``many_terms`` only decides
    how a client is counted, never whether.
    """
    limit = check_limit(limit)
    entered = history.select("client_id", trim_space(F.col("search")).alias("search"))
    entered = entered.where("search != '' and client_id is not null").distinct()
    # A term of one client cannot be related to any other.
    common = entered.groupBy("search").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("search")
    entered = entered.join(common, "search")
    sizes = entered.groupBy("client_id").agg(F.count(F.lit(1)).alias("n"))
    sized = entered.join(sizes, "client_id")

    terms = sized.where(F.col("n") <= many_terms).groupBy("client_id").agg(F.collect_list("search").alias("terms"))
    pairs = (
        terms.select("terms", F.explode("terms").alias("search"))
        .select("search", F.explode("terms").alias("related"))
        .where("search != related")
        .groupBy("search", "related")
        .agg(F.count(F.lit(1)).alias("clients"))
    )
    busy = sized.where(F.col("n") > many_terms).groupBy("search").agg(F.sort_array(F.collect_list("client_id")).alias("busy"))
    others = busy.select(F.col("search").alias("related"), F.col("busy").alias("other"))
    both = F.coalesce(F.size(F.array_intersect("busy", "other")), F.lit(0))
    shared = F.when(F.col("busy").isNull() | F.col("other").isNull(), 0).otherwise(both)
    counted = (
        pairs.join(busy, "search", "left")
        .join(others, "related", "left")
        .select("search", "related", (F.col("clients") + shared).alias("clients"))
        .where("clients > 1")
    )
    # A pair found both ways has all its clients in ``counted``.
    found = counted.union(_pairs_of_busy_clients(busy, limit)).groupBy("search", "related").agg(F.max("clients").alias("clients"))
    return _ranked(found, "search", limit).select("search", "rank", "related", "clients")
