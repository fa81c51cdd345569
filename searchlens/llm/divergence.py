"""How the sources of a language differ in the words they use.

Arrow kernels count terms inside each task; the merged counts are split into
shards of terms, and each shard adds up its part of every source's divergence.
Shares are whole billionths, so all sums are exact in any order.

A null text, language or source counts as empty. Terms are runs of letters
(A-Z folded, everything outside ASCII counts as a letter). A language keeps the
terms that at least ``MIN_DOCS`` of its documents hold. Each kept term has a
share p in every source, smoothed by one occurrence; against a share q it
diverges by (p - q)^2 / q.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchlens.llm.texts import checkpointed, read_table, ship_package

NO_LETTERS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
MIN_DOCS = 3
SCALE = 1_000_000_000
TOP_TERMS = 200

# Characters that are split into terms at once, and different terms that a task counts before it hands them on.
_SPLIT_CHARS = 1 << 22
_COUNTED_TERMS = 1 << 18
# Counts in a shard of terms, and shares that are compared at once.
_SHARD_ROWS = 1 << 17
_SHARES = 1 << 18

KEYS = ["lang", "source", "term"]
COUNTS_DDL = "lang string, source string, term string, count bigint, docs bigint"
PARTS_DDL = "lang string, source string, part string, item string, value bigint"


def _merged(parts: list[pa.Table]) -> pa.Table:
    found = pa.concat_tables(parts).group_by(KEYS).aggregate([("count", "sum"), ("docs", "sum")])
    return found.rename_columns([*KEYS, "count", "docs"])


def count_terms(texts: pa.Array, langs: pa.Array, sources: pa.Array) -> pa.Table:
    """(lang, source, term, count, docs) of some documents; each group also has a row for the empty term."""
    words = pc.split_pattern_regex(pc.ascii_lower(texts), pattern=NO_LETTERS)
    doc = pa.concat_arrays([pc.list_parent_indices(words).cast(pa.int64()), pa.array(range(len(texts)), pa.int64())])
    term = pa.concat_arrays([pc.list_flatten(words), pa.array([""] * len(texts), texts.type)])
    per_doc = pa.table({"doc": doc, "term": term.dictionary_encode()}).group_by(["doc", "term"]).aggregate([([], "count_all")])
    doc = per_doc["doc"]
    found = pa.table(
        {
            "lang": langs.take(doc.combine_chunks()),
            "source": sources.take(doc.combine_chunks()),
            "term": per_doc["term"].cast(texts.type),
            "count": per_doc["count_all"],
            "docs": pa.array(np.ones(len(doc), np.int64)),
        }
    )
    return _merged([found])


def _pieces(batch: pa.RecordBatch) -> Iterator[list[pa.Array]]:
    """The columns of ``batch`` in pieces of about ``_SPLIT_CHARS`` bytes of text."""
    # Cast before slicing: kernels misread a slice that was cast afterwards.
    columns = [column.cast(pa.large_string()) for column in batch.columns]
    ends = np.cumsum(pc.binary_length(columns[0]).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(batch):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + _SPLIT_CHARS, "right")))
        yield [column.slice(start, stop - start) for column in columns]
        start = stop


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts: list[pa.Table] = []
    for batch in batches:
        for piece in _pieces(batch):
            parts.append(count_terms(*piece))
            if sum(map(len, parts)) > _COUNTED_TERMS:
                parts = [_merged(parts)]
                if len(parts[0]) > _COUNTED_TERMS // 2:
                    yield from parts.pop().to_batches()
    if parts:
        yield from _merged(parts).to_batches()


def shares(counts: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(SCALE * (count + 1) / (total + terms)), exactly."""
    if len(counts) and counts.max() >= 1 << 32:
        counts = counts.astype(object)  # Python's integers don't overflow
    return (1 + SCALE * (counts + 1) // (total + terms)).astype(np.int64)


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def shard_parts(counts: pa.Table, groups: pa.Table, top: int = TOP_TERMS) -> pa.Table:
    """What one shard of a language's terms adds to each pair of sources, and the best ``top`` terms of each source in it."""
    sources = groups["source"].to_pylist()
    totals, size = groups["total"].to_numpy(), groups["terms"][0].as_py()
    place = {source: i for i, source in enumerate(sources)}
    column = np.array([place[s] for s in counts["source"].to_pylist()], np.int64)
    coded = counts["term"].combine_chunks().dictionary_encode()
    words, row, n = coded.dictionary, coded.indices.to_numpy(), counts["count"].to_numpy()
    order = np.argsort(row, kind="stable")
    row, column, n = row[order], column[order], n[order]

    pairs = np.zeros((len(sources), len(sources)), np.int64)
    found = []
    step = max(1, _SHARES // len(sources))
    for start in range(0, len(words), step):
        low, high = np.searchsorted(row, [start, start + step])
        block = np.zeros((min(step, len(words) - start), len(sources)), np.int64)
        block[row[low:high] - start, column[low:high]] = n[low:high]
        p = shares(block, totals, size)
        for i in range(len(sources)):
            pairs[i] += divergence(p[:, i : i + 1], p).sum(0)
        q = shares(block.sum(1, keepdims=True), totals.sum(), size)
        at, source = np.nonzero((block > 0) & (p > q))
        found.append((source, at + start, divergence(p[at, source], q[at, 0])))

    source, term, value = (np.concatenate([part[i] for part in found]) if found else np.zeros(0, np.int64) for i in range(3))
    by_bytes = np.empty(len(words), np.int64)
    by_bytes[pc.sort_indices(words.cast(pa.large_binary())).to_numpy()] = np.arange(len(words))
    best = np.lexsort((by_bytes[term], -value, source))
    source, term, value = source[best], term[best], value[best]
    kept = np.arange(len(source)) - np.searchsorted(source, source) < top
    source, term, value = source[kept], term[kept], value[kept]

    a, b = np.nonzero(~np.eye(len(sources), dtype=bool))
    names = pa.array(sources, pa.string())
    return pa.table(
        {
            "lang": pa.array([groups["lang"][0].as_py()] * (len(a) + len(source)), pa.string()),
            "source": pa.concat_arrays([names.take(pa.array(a)), names.take(pa.array(source))]),
            "part": pa.array(["pair"] * len(a) + ["term"] * len(source), pa.string()),
            "item": pa.concat_arrays([names.take(pa.array(b)), words.take(pa.array(term)).cast(pa.string())]),
            "value": np.concatenate([pairs[a, b], value]),
        }
    )


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for the ``lang``, ``source`` and ``text`` of ``docs``.

    Part ``pair`` ranks the language's other sources by how far this source's
    shares are from theirs; part ``term`` the ``top`` terms that this source uses
    more than its language does. A language's only source has no pairs, a source
    without terms of its own no terms, and an empty table no rows.
    """
    ship_package()
    empty = F.lit("")
    counts = checkpointed(
        docs.select(*[F.coalesce(docs[c].cast("string"), empty).alias(c) for c in ("text", "lang", "source")])
        .mapInArrow(_count_batches, COUNTS_DDL)
        .groupBy(*KEYS)
        .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
        .withColumn("lang_docs", F.sum("docs").over(Window.partitionBy("lang", "term")))
        .where((F.col("lang_docs") >= min_docs) | (F.col("term") == ""))
        .withColumn("first", F.row_number().over(Window.partitionBy("lang", "term").orderBy("source")) == 1)
        .select(*KEYS, "count", "first")
    )
    kept = F.col("term") != ""
    totals = counts.groupBy("lang", "source").agg(
        F.coalesce(F.sum(F.when(kept, F.col("count"))), F.lit(0)).alias("total"), F.count_if(kept & F.col("first")).alias("terms")
    )
    groups = totals.withColumn("terms", F.sum("terms").over(Window.partitionBy("lang")))
    shards = max(1, -(-counts.count() // _SHARD_ROWS))
    shard = F.pmod(F.xxhash64("term"), F.lit(shards)).cast("int")
    parts = (
        counts.where(kept)
        .select("lang", shard.alias("shard"), "source", "term", "count")
        .groupBy("lang", "shard")
        .cogroup(groups.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).groupBy("lang", "shard"))
        .applyInArrow(lambda found, of: shard_parts(found, of, top), PARTS_DDL)
    )
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (
        parts.groupBy("lang", "source", "part", "item")
        .agg(F.sum("value").alias("value"))
        .withColumn("rank", F.row_number().over(order))
        .where((F.col("part") == "pair") | (F.col("rank") <= top))
    )


def divergence_report(spark: SparkSession, folder: str) -> DataFrame:
    """For each language and source of the documents: how far the others are, and which terms set it apart."""
    return source_divergence(read_table(spark, folder, "documents"))
