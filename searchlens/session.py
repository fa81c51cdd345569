"""Spark session settings and the shared storage folder of a job."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. Time buckets are computed in UTC whatever
# the session zone, but UTC keeps displayed instants consistent too.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


# Settings for streams with a large state (a real vocabulary): the RocksDB
# state store keeps the running counts off the JVM heap, and changelog
# checkpointing uploads only the keys a micro-batch changed. A checkpoint is
# tied to the store it was started with, so choose before the first start.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "searchlens",
    conf: dict | None = None,
    large_state: bool = False,
) -> SparkSession:
    """A session with the settings above plus ``conf``; ``large_state`` adds :data:`LARGE_STATE_CONF`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**DEFAULT_CONF, **(LARGE_STATE_CONF if large_state else {}), **(conf or {})}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is ``spark.checkpoint.dir`` of the session (or the folder given to
    ``SparkContext.setCheckpointDir``), a location every executor reaches.
    When neither is set, a folder under the SQL warehouse becomes the session's
    checkpoint folder, unless that is a local folder and the master is not:
    each executor would then write to its own disk.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if warehouse.startswith(("file:", "/")) and not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(f"{warehouse.rstrip('/')}/searchlens-checkpoints")
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared storage folder."""
    return f"{storage_root(spark)}/searchlens/{job}/{uuid.uuid4().hex}"
