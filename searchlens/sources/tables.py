"""Batch readers of the search-analytics tables.

Every reader passes an explicit schema, so an empty table still has its
columns and no job pays for schema inference over a large folder. File
formats read ``<base_dir>/<name>.<fmt>`` (a file or a folder of files);
another ``fmt``, such as a document store's connector, takes its location
from ``options`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from searchlens.schemas import (
    MESSAGE_TABLE_SCHEMA,
    SEARCH_HISTORY_SCHEMA,
    SEARCH_SUBMISSIONS_SCHEMA,
    STATS_SCHEMAS,
)

FILE_FORMATS = frozenset({"parquet", "orc", "json", "csv", "avro", "text"})


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` in a folder of tables stored as ``fmt`` files."""
    return f"{base_dir.rstrip('/')}/{name}.{fmt}"


def read_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    schema: StructType,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Table ``name`` with ``schema``, from files under ``base_dir`` or from a connector."""
    reader = spark.read.schema(schema).format(fmt).options(**(options or {}))
    return reader.load(table_path(base_dir, name, fmt)) if fmt in FILE_FORMATS else reader.load()


def read_messages(spark: SparkSession, base_dir: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """The raw search-event log (topic, partition, offset, ingest_ts, value)."""
    return read_table(spark, base_dir, "search_messages", MESSAGE_TABLE_SCHEMA, fmt, options)


def read_stats(
    spark: SparkSession, base_dir: str, table: str, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """A snapshot store (``search_stats``, ``region_stats`` or ``time_stats``) as stored."""
    return read_table(spark, base_dir, table, STATS_SCHEMAS[table], fmt, options)


def read_history(spark: SparkSession, base_dir: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """The search box's raw submissions."""
    return read_table(spark, base_dir, "search_history", SEARCH_HISTORY_SCHEMA, fmt, options)


def read_submissions(spark: SparkSession, base_dir: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """The search box's submissions as received, one row per delivery."""
    return read_table(spark, base_dir, "search_submissions", SEARCH_SUBMISSIONS_SCHEMA, fmt, options)
