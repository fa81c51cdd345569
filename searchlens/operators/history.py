"""Search-box submissions: cleaning, recent searches and publishing as messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens.functions.text import trim_space
from searchlens.functions.time import utc_wall_time

# Time text of the published messages, as the producer writes it.
MESSAGE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def clean_history_terms(history: DataFrame) -> DataFrame:
    """Rows whose trimmed search is not blank, with the trimmed search; repeats kept."""
    return history.select(
        "client_id", "entered_at", trim_space(F.col("search")).alias("search")
    ).where(F.col("search") != "")


def recent_searches(history: DataFrame, n: int = 20) -> DataFrame:
    """Each client's last ``n`` accepted entries, newest first (position 1).

    ``row_number`` compared with a literal lets Spark insert a group limit
    on both sides of the shuffle, so even a client holding a large share of
    the rows sends at most ``n`` rows per input partition.
    """
    accepted = history.select(
        "client_id", "entered_at", trim_space(F.col("search")).alias("search"), "region"
    ).where(F.col("search") != "")
    order = Window.partitionBy("client_id").orderBy(
        F.col("entered_at").desc(), F.col("search").asc(), F.col("region").asc_nulls_last()
    )
    ranked = accepted.withColumn("position", F.row_number().over(order)).where(F.col("position") <= n)
    return ranked.select("client_id", F.col("position").cast("int"), "search", "region", "entered_at")


def publish_search_events(history: DataFrame) -> DataFrame:
    """One keyless JSON message per submission, repeats kept.

    ``value`` holds search and region unchanged and both time fields as the
    UTC submit time; null fields are left out of the object.
    """
    text = F.date_format(utc_wall_time(F.col("entered_at")), MESSAGE_TIME_FORMAT)
    event = F.struct(
        F.col("search").alias("search"),
        F.col("region").alias("region"),
        text.alias("current_ts"),
        text.alias("timestamp"),
    )
    return history.select("client_id", "entered_at", F.to_json(event).alias("value"))
