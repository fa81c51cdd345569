"""Streaming readers of the search topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from searchlens.schemas import MESSAGE_TABLE_SCHEMA


def read_message_stream(
    spark: SparkSession,
    source: str | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
    max_files_per_trigger: int | None = None,
    schema: StructType = MESSAGE_TABLE_SCHEMA,
) -> DataFrame:
    """The search topic as a stream with the message table's columns.

    ``fmt="kafka"`` subscribes to a topic (``options`` carry
    ``kafka.bootstrap.servers``, ``subscribe``, ``startingOffsets`` and
    ``failOnDataLoss``); the broker's append time becomes ``ingest_ts``.
    Any file format reads a folder of message files with a fixed schema,
    which ``schema`` replaces for a stream of other rows.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        raw = spark.readStream.format("kafka").options(**opts).load()
        return raw.select(
            "topic", "partition", "offset", F.col("timestamp").alias("ingest_ts"), "value"
        )
    if max_files_per_trigger is not None:
        opts["maxFilesPerTrigger"] = str(max_files_per_trigger)
    folder = source
    if not _is_dir(spark, source):
        # A file source watches a folder: watch the file's folder for its name.
        folder, name = source.rstrip("/").rsplit("/", 1)
        opts.setdefault("pathGlobFilter", name)
    reader = spark.readStream.schema(schema).format(fmt).options(**opts)
    return reader.load(folder)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())
