"""The event archive: every message of the topic stored once, by outcome and arrival date.

One query decodes each message and writes it with Spark's file sink, whose log
lists the files of each finished micro-batch. A restart resumes from the
checkpoint, and readers of the archive's folder see neither lost nor repeated
messages. Read it with the functions below: a sub-folder read by itself would
bypass that log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from searchlens.functions.time import date_utc
from searchlens.operators.messages import with_decoded
from searchlens.schemas import MESSAGE_FIELDS
from searchlens.sources.snapshot_store import path_exists

# A valid event, an object without a search term, or anything else.
ARCHIVED, NO_TERM, UNREADABLE = "archived", "no_term", "unreadable"
PLACE = ("partition", "offset", "ingest_ts")
ARCHIVE_DDL = (
    "partition int, offset long, ingest_ts timestamp, search string, region string, current_ts string, "
    "timestamp string, value binary, outcome string, arrival_date date"
)


def sorted_out(messages: DataFrame) -> DataFrame:
    """Every message with its ``outcome`` and ``arrival_date``: events as decoded fields, others as raw ``value``."""
    outcome = (
        F.when(~F.col("decodable"), UNREADABLE).when(F.col("search").isNull(), NO_TERM).otherwise(ARCHIVED)
    )
    decoded = with_decoded(messages).withColumn("outcome", outcome)
    is_event = F.col("outcome") == ARCHIVED
    return decoded.select(
        *PLACE,
        *[F.when(is_event, F.col(name)).alias(name) for name in MESSAGE_FIELDS],
        F.when(~is_event, F.col("value")).alias("value"),
        "outcome",
        date_utc(F.col("ingest_ts")).alias("arrival_date"),
    )


def start_archive(raw: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the query that archives the message stream ``raw`` in ``folder``."""
    return (
        sorted_out(raw)
        .writeStream.format("parquet")
        .partitionBy("outcome", "arrival_date")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 minute"}))
        .start(folder)
    )


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    if not path_exists(spark, f"{folder}/_spark_metadata"):  # nothing has arrived yet
        return spark.createDataFrame([], ARCHIVE_DDL)
    return spark.read.schema(ARCHIVE_DDL).parquet(folder)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The archived events, their fields as sent."""
    return _stored(spark, folder).where(F.col("outcome") == ARCHIVED).select(*PLACE, *MESSAGE_FIELDS, "arrival_date")


def read_set_aside(spark: SparkSession, folder: str) -> DataFrame:
    """The messages that are no valid event, with the reason and the raw value."""
    rows = _stored(spark, folder).where(F.col("outcome") != ARCHIVED)
    return rows.select(*PLACE, F.col("outcome").alias("reason"), "value", "arrival_date")


def archive_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per arrival date: all, archived, without a term and unreadable. Reads no column of the files."""
    kinds = {name: F.count_if(F.col("outcome") == name).alias(name) for name in (ARCHIVED, NO_TERM, UNREADABLE)}
    return _stored(spark, folder).groupBy("arrival_date").agg(F.count(F.lit(1)).alias("messages"), *kinds.values())
