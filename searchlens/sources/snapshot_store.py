"""Versioned snapshot store on plain Parquet folders.

A store table is a folder holding one sub-folder per version::

    <root>/<table>/batch_id=<N>/attempt=<id>/part-*.parquet
                                             _SUCCESS

Each write goes to a fresh ``attempt`` folder, and Spark's output committer
adds ``_SUCCESS`` only once every task has committed. A version counts as
written when one of its attempts carries that marker. So:

* a reader never sees a half-written version, and running readers keep
  their version while a newer one is written;
* a replayed micro-batch writes its version again, as a newer attempt that
  supersedes the first; a crashed attempt has no marker and is ignored;
* nothing is overwritten in place. A store with ``retain`` set removes
  superseded versions, of those that the same object wrote.

Only directory listings pass through the driver; rows go from executors
straight to storage.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Written after Spark has committed all files of an attempt. Spark's own marker
# can be turned off by a cluster setting.
_COMPLETE = "_COMPLETE"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath) if status.isDirectory()]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def _mark_complete(spark: SparkSession, path: str) -> None:
    fs, jpath = _hadoop_fs(spark, f"{path}/{_COMPLETE}")
    fs.create(jpath).close()


def _remove(spark: SparkSession, path: str) -> None:
    fs, jpath = _hadoop_fs(spark, path)
    fs.delete(jpath, True)


@dataclass(frozen=True)
class SnapshotStore:
    """One versioned table of a snapshot store.

    With ``retain``, every write removes the older versions that this object
    wrote, but for the newest ``retain``: the last for readers to come, the
    others for readers still at work.
    """

    spark: SparkSession
    root: str
    table: str
    table_schema: StructType  # schema as read, batch_id included
    retain: int | None = None
    _written: list[tuple[int, str]] = field(default_factory=list, init=False, compare=False, repr=False)

    @property
    def schema(self) -> StructType:
        """Schema of the stored files: batch_id lives in the folder name."""
        return StructType([f for f in self.table_schema.fields if f.name != "batch_id"])

    @property
    def path(self) -> str:
        return f"{self.root.rstrip('/')}/{self.table}"

    def _version_path(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={int(batch_id)}"

    def _complete_attempt(self, batch_id: int) -> str | None:
        version = self._version_path(batch_id)
        attempts = sorted((a for a in _list_dirs(self.spark, version) if a.startswith("attempt=")), reverse=True)
        for attempt in attempts:
            if path_exists(self.spark, f"{version}/{attempt}/{_COMPLETE}"):
                return f"{version}/{attempt}"
        return None

    def _batch_ids(self) -> list[int]:
        """Batch ids that have a version folder (complete or not), ascending; one listing."""
        prefix = "batch_id="
        return sorted(int(n[len(prefix):]) for n in _list_dirs(self.spark, self.path) if n.startswith(prefix))

    def complete_versions(self, after: int | None = None) -> list[int]:
        """Batch ids whose version is completely written, ascending; only those above ``after`` if given."""
        ids = [b for b in self._batch_ids() if after is None or b > after]
        return [b for b in ids if self._complete_attempt(b) is not None]

    def newest_complete_version(self, upto: int | None = None) -> int | None:
        """The largest completely written batch id (at most ``upto``), checked from the newest down."""
        for batch_id in reversed(self._batch_ids()):
            if upto is not None and batch_id > upto:
                continue
            if self._complete_attempt(batch_id) is not None:
                return batch_id
        return None

    def is_complete(self, batch_id: int) -> bool:
        return self._complete_attempt(batch_id) is not None

    def write_version(self, rows: DataFrame, batch_id: int, replace: bool = False) -> bool:
        """Write ``rows`` as version ``batch_id``; a complete one stays unless ``replace`` is set.

        Returns True when a version was written.
        """
        if not replace and self.is_complete(batch_id):
            return False
        target = f"{self._version_path(batch_id)}/attempt={time.time_ns():020d}-{uuid.uuid4().hex}"
        rows.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(target)
        _mark_complete(self.spark, target)
        self._written.append((batch_id, target))
        if self.retain is not None:
            self.remove_superseded(self.retain)
        return True

    def remove_superseded(self, keep: int) -> None:
        """Remove what this object wrote, except for the newest attempts of its ``keep`` largest batch ids."""
        newest = {batch_id: target for batch_id, target in self._written}
        kept = {newest[batch_id] for batch_id in sorted(newest)[-keep:]} if keep else set()
        for written in [w for w in self._written if w[1] not in kept]:
            _remove(self.spark, written[1])
            self._written.remove(written)

    def _read(self, paths: list[str]) -> DataFrame:
        full = self.table_schema
        if not paths:
            return self.spark.createDataFrame([], full)
        frame = self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*paths)
        # batch_id comes from the folder name; attempt is storage detail.
        return frame.withColumn("batch_id", frame["batch_id"].cast("long")).select(*full.fieldNames())

    def read_version(self, batch_id: int) -> DataFrame:
        """One complete version, with its batch_id column."""
        attempt = self._complete_attempt(batch_id)
        return self._read([attempt] if attempt else [])

    def read_newest(self) -> DataFrame:
        """The newest complete version (no rows when the store is empty)."""
        newest = self.newest_complete_version()
        return self._read([self._complete_attempt(newest)] if newest is not None else [])

    def read_all(self) -> DataFrame:
        """Every complete version, one attempt each, with its batch_id column."""
        return self._read([self._complete_attempt(v) for v in self.complete_versions()])
