"""Shared pieces of the text operators."""

from __future__ import annotations

import functools
import os
import shutil
import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

from searchlens.session import storage_root

# The word splitting of the .tiktoken vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Results that a task holds before it hands them on.
ROWS = 512


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


@functools.cache
def _package_archive() -> str:
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    to = os.path.join(tempfile.mkdtemp(prefix="searchlens-"), os.path.basename(package))
    return shutil.make_archive(to, "zip", os.path.dirname(package), os.path.basename(package))


def ship_package() -> None:
    """Send this package to the executors of the active session, whose Python may not have it installed."""
    context = SparkSession.active().sparkContext
    name = os.path.basename(_package_archive())
    if not any(path.endswith(f"/{name}") for path in context.listFiles):
        context.addPyFile(_package_archive())


def each_value(make: Callable[[], Callable], result: DataType, arrow_type: pa.DataType) -> Callable[..., Column]:
    """A column function that applies one Python function to every value of a column.

    ``make`` runs once per task and returns the function, so models load once.
    Values are converted one at a time: a batch is never held as Python objects.
    """
    ship_package()

    @arrow_udf(result)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = make()
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                yield pa.array((work(value.as_py()) for value in part), arrow_type, size=len(part))

    return apply


def checkpointed(frame: DataFrame) -> DataFrame:
    """``frame`` stored in the session's shared checkpoint folder, so that lost executors cost no earlier step."""
    storage_root(frame.sparkSession)
    return frame.checkpoint()


def tokenizer_folder(path: str | None = None) -> str:
    """``path``, or the folder named by the environment variable TOKENIZER_DIR."""
    return path or os.environ["TOKENIZER_DIR"]


def without(frame: DataFrame, *names: str) -> DataFrame:
    """``frame`` less the columns that an operator is about to add (names compare without case)."""
    taken = {name.lower() for name in names}
    return frame.select([frame[f"`{c}`"] for c in frame.columns if c.lower() not in taken])
