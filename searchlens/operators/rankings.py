"""Top-k lists, leaderboards and the dashboard panels.

Every top-k is an ordered limit, which Spark runs as TakeOrderedAndProject:
each task keeps its own k best rows and only those reach the final merge.
Ranks, shares and filters run after the limit, on at most k rows, so their
unpartitioned windows stay tiny.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens.functions.labels import count_label, share_pct


def check_limit(limit: int) -> int:
    if int(limit) < 1:
        raise ValueError(f"limit must be at least 1, got {limit}")
    return int(limit)


def count_order(key: str, count_col: str = "count") -> list[Column]:
    """Largest count first; ties by key in code-point order, null last."""
    return [F.col(count_col).desc(), F.col(key).asc_nulls_last()]


def top_k(
    frame: DataFrame,
    key: str,
    limit: int = 10,
    count_col: str = "count",
    rank_col: str = "rank",
    order: list[Column] | None = None,
) -> DataFrame:
    """The ``limit`` rows with the largest ``count_col``, numbered 1.. in ``rank_col``."""
    order = order or count_order(key, count_col)
    top = frame.orderBy(*order).limit(check_limit(limit))
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def displayable(series: DataFrame) -> DataFrame:
    """Hide rows whose name is null or empty or whose value is not above 0."""
    return series.where(F.col("name").isNotNull() & (F.col("name") != "") & (F.col("value") > 0))


def with_rank_and_share(shown: DataFrame) -> DataFrame:
    """Rank by value (name breaks ties) and share of the shown total, with a count label."""
    total = F.sum("value").over(Window.partitionBy())
    order = Window.orderBy(F.col("value").desc(), F.col("name").asc())
    return shown.select(
        F.row_number().over(order).alias("rank"),
        "name",
        "value",
        count_label(F.col("value")).alias("value_label"),
        share_pct(F.col("value"), total).alias("share_pct"),
    )


def leaderboard(counts: DataFrame, key: str, limit: int = 10, count_col: str = "count") -> DataFrame:
    """The dashboard table: top ``limit`` by count, then hidden rows dropped, then rank and share.

    The cut comes first, so a null or empty key still takes a slot and the
    table may hold fewer than ``limit`` rows.
    """
    top = counts.orderBy(*count_order(key, count_col)).limit(check_limit(limit))
    series = top.select(F.col(key).alias("name"), F.col(count_col).alias("value"))
    return with_rank_and_share(displayable(series))


def leaders(boards: dict[str, DataFrame], n: int = 5) -> DataFrame:
    """The first ``n`` entries of each leaderboard, tagged by board name."""
    frames = [
        board.where(F.col("rank") <= n).select(F.lit(name).alias("board"), "rank", "name")
        for name, board in boards.items()
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def dashboard(search_snap: DataFrame, region_snap: DataFrame, limit: int = 10, now: Column | None = None) -> DataFrame:
    """Both top lists in one result, stamped with the query time; nothing hidden."""
    stamp = F.current_timestamp() if now is None else now

    def panel(name: str, snap: DataFrame, key: str) -> DataFrame:
        top = top_k(snap, key, limit)
        return top.select(
            F.lit(name).alias("panel"),
            F.col("rank").cast("int").alias("rank"),
            F.col(key).alias("name"),
            F.col("count").alias("value"),
            stamp.alias("last_updated"),
        )

    return panel("topSearches", search_snap, "search").unionByName(panel("regionDistribution", region_snap, "region"))


def newest_first(versions: DataFrame, key: str, limit: int = 10) -> DataFrame:
    """First rows by batch_id, then count, both descending, key ascending (nulls last).

    Runs on into older versions when the newest holds fewer than ``limit`` keys.
    """
    order = [F.col("batch_id").desc(), F.col("count").desc(), F.col(key).asc_nulls_last()]
    top = top_k(versions, key, limit, rank_col="position", order=order)
    return top.select(F.col("position").cast("int"), key, "count", "batch_id")
