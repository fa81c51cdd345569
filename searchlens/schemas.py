"""Schemas of the search-analytics tables and of the decoded event."""

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The four fields carried by one search message, all read as text.
MESSAGE_FIELDS = ("search", "region", "current_ts", "timestamp")

EVENT_SCHEMA = StructType([StructField(name, StringType()) for name in MESSAGE_FIELDS])

# Subsets of the message fields read by the counting jobs; the decoder
# converts only the fields it is given.
TERM_FIELDS = ("search",)
TERM_REGION_FIELDS = ("search", "region")
TERM_SENT_FIELDS = ("search", "timestamp")

# Raw records of the search topic, as Kafka would deliver them (the broker
# append time is called ingest_ts).
MESSAGE_TABLE_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("ingest_ts", TimestampType()),
        StructField("value", BinaryType()),
    ]
)


def keyed_stats_schema(key: str) -> StructType:
    """Schema of a term or region snapshot store keyed by ``key``."""
    return StructType(
        [
            StructField("doc_id", StringType()),
            StructField(key, StringType()),
            StructField("count", LongType()),
            StructField("batch_id", LongType()),
            StructField("updated_at", StringType()),
        ]
    )


SEARCH_STATS_SCHEMA = keyed_stats_schema("search")
REGION_STATS_SCHEMA = keyed_stats_schema("region")

TIME_STATS_SCHEMA = StructType(
    [
        StructField("doc_id", StringType()),
        StructField("hour", IntegerType()),
        StructField("date", StringType()),
        StructField("count", LongType()),
        StructField("batch_id", LongType()),
        StructField("updated_at", StringType()),
    ]
)

SEARCH_HISTORY_SCHEMA = StructType(
    [
        StructField("client_id", StringType()),
        StructField("entered_at", TimestampType()),
        StructField("search", StringType()),
        StructField("region", StringType()),
        StructField("shown_time", StringType()),
    ]
)

# Search-box submissions as a server receives them; a browser may deliver one several times.
SEARCH_SUBMISSIONS_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("client_id", LongType()),
        StructField("sent_at", TimestampType()),
        StructField("search", StringType()),
        StructField("region", StringType()),
    ]
)

REPORT_SCHEMA = StructType(
    [
        StructField("search", StringType()),
        StructField("region", StringType()),
        StructField("total_count", LongType()),
        StructField("report_type", StringType()),
        StructField("generated_at", TimestampType()),
    ]
)

STATS_SCHEMAS = {
    "search_stats": SEARCH_STATS_SCHEMA,
    "region_stats": REGION_STATS_SCHEMA,
    "time_stats": TIME_STATS_SCHEMA,
}

# Key column of each keyed store.
STORE_KEYS = {"search_stats": "search", "region_stats": "region"}
