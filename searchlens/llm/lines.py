"""Removal of lines that other documents have too.

Lines are known by 128-bit hashes. Those that several documents hold are split
into shards; each shard has a minimal perfect hash, which gives every line its
own place in three plain arrays: a fingerprint, the smallest document with the
line and the number of documents. Documents send the hashes of their lines to
the shards, which look them up in bulk; no line is sorted or joined as text.

A line's key is the line without white space at its ends and with A-Z folded.
Only keys of ``MIN_CHARS`` characters or more count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.llm.texts import checkpointed, each_value, read_table, ship_package, without

MIN_CHARS = 10
# Lines in a shard, and hashes that one task looks up in a shard; a shard with more gets several copies.
SHARD_LINES = 1 << 14
SHARD_PROBES = 1 << 20
# Rows that a task holds before it hands them on.
_ROWS = 1 << 16

SHARD_DDL = "shard int, levels array<binary>, prints binary, firsts binary, docs binary, copies int"


def line_hash(line: bytes) -> bytes | None:
    """The hash of a line's key; None for a key that is too short."""
    key = line.strip().lower()
    if len(key) < 4 * MIN_CHARS and len(key.decode()) < MIN_CHARS:
        return None
    return xxhash.xxh3_128_digest(key)


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, line) for the different keys of each document."""
    ids, hashes = [], []
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            found = set(map(line_hash, text.as_py().split(b"\n"))) - {None}
            ids += [doc_id.as_py()] * len(found)
            hashes += found
            if len(ids) > _ROWS:
                yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(hashes, pa.binary())], ["doc_id", "line"])
                ids, hashes = [], []
    yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(hashes, pa.binary())], ["doc_id", "line"])


def _halves(lines: pa.Array) -> np.ndarray:
    """The hashes as rows of two 64-bit numbers."""
    return np.frombuffer(b"".join(lines.to_pylist()), np.uint64).reshape(-1, 2)


def _slots(halves: np.ndarray, level: int, size: int) -> np.ndarray:
    x = halves[:, 0] + np.uint64(level) * (halves[:, 1] | np.uint64(1))
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return ((x ^ (x >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


def build_levels(halves: np.ndarray) -> list[np.ndarray]:
    """A minimal perfect hash of different hashes: per level, the slots that exactly one of the remaining ones takes."""
    levels = []
    while len(halves):
        size = 2 * len(halves) + 7 & ~7
        slots = _slots(halves, len(levels), size)
        alone = np.bincount(slots, minlength=size) == 1
        levels.append(alone)
        halves = halves[~alone[slots]]
    return levels


def places(levels: list[np.ndarray], halves: np.ndarray) -> np.ndarray:
    """The place of each hash; a hash that is not in the shard gets that of another, or -1."""
    found, left, before = np.full(len(halves), -1), np.arange(len(halves)), 0
    for level, alone in enumerate(levels):
        slots = _slots(halves[left], level, len(alone))
        hit = alone[slots]
        rank = np.cumsum(alone)
        found[left[hit]] = before + rank[slots[hit]] - 1
        before += int(rank[-1])
        left = left[~hit]
    return found


def build_shard(lines: pa.Table) -> pa.Table:
    """One row with the index of a shard's lines (shard, line, first, docs)."""
    halves = _halves(lines["line"])
    levels = build_levels(halves)
    order = np.argsort(places(levels, halves))
    docs = lines["docs"].to_numpy()
    row = {
        "shard": lines["shard"][0].as_py(),
        "levels": [np.packbits(alone).tobytes() for alone in levels],
        "prints": halves[order, 1].tobytes(),
        "firsts": lines["first"].to_numpy()[order].tobytes(),
        "docs": docs[order].tobytes(),
        "copies": 1 + int(docs.sum()) // SHARD_PROBES,
    }
    types = [pa.int32(), pa.list_(pa.binary()), pa.binary(), pa.binary(), pa.binary(), pa.int32()]
    return pa.Table.from_pylist([row], pa.schema(list(zip(row, types))))


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, line) of the probes whose line has an earlier document. Each shard's index comes before its probes."""
    shard, levels, prints, firsts, docs = -1, [], *[np.zeros(0, np.int64)] * 3
    for batch in batches:
        indexes, rows = batch.column("index"), batch.select(["shard", "doc_id", "line"])
        starts = np.flatnonzero(indexes.is_valid().to_numpy(zero_copy_only=False)).tolist()
        for start, end in zip([0, *starts], [*starts, len(batch)]):
            if start == end:
                continue
            if (index := indexes[start].as_py()) is not None:
                shard = index["shard"]
                levels = [np.unpackbits(np.frombuffer(level, np.uint8)).astype(bool) for level in index["levels"]]
                prints = np.frombuffer(index["prints"], np.uint64)
                firsts, docs = (np.frombuffer(index[name], np.int64) for name in ("firsts", "docs"))
            # A shard without common lines has no index, and nothing to find.
            part = rows.slice(start, end - start).filter(
                pc.and_(pc.equal(rows["shard"].slice(start, end - start), shard), rows["line"].slice(start, end - start).is_valid())
            )
            halves, ids = _halves(part["line"]), part["doc_id"].to_numpy()
            at = places(levels, halves)
            again = at >= 0
            again[again] = (prints[at[again]] == halves[again, 1]) & (docs[at[again]] > 1) & (firsts[at[again]] != ids[again])
            yield part.select(["doc_id", "line"]).filter(pa.array(again))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line): the hashes of each document's lines that a document with a smaller id has too."""
    ship_package()
    texts = docs.where("doc_id is not null and text is not null")
    lines = texts.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary")).mapInArrow(
        _hash_lines, "doc_id bigint, line binary"
    )
    common = checkpointed(
        lines.groupBy("line").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("docs")).where("docs > 1")
    )
    shards = 1 + common.count() // SHARD_LINES
    shard = F.pmod(F.xxhash64("line"), F.lit(shards)).cast("int").alias("shard")
    index = checkpointed(common.select(shard, "line", "first", "docs").groupBy("shard").applyInArrow(build_shard, SHARD_DDL))
    # Fewer rows than shards and than one for every SHARD_PROBES lines of the corpus.
    crowded = F.broadcast(index.where("copies > 1").select("shard", "copies"))
    copy = F.pmod(F.xxhash64("doc_id"), F.coalesce("copies", F.lit(1))).cast("int").alias("copy")
    nothing = F.lit(None)
    probes = lines.select(shard, "doc_id", "line").join(crowded, "shard", "left").select(
        "shard", copy, "doc_id", "line", nothing.alias("index")
    )
    copies = index.select(
        "shard",
        F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"),
        nothing.cast("long").alias("doc_id"),
        nothing.cast("binary").alias("line"),
        F.struct("shard", "levels", "prints", "firsts", "docs").alias("index"),
    )
    return (
        copies.union(probes)
        .repartition("shard", "copy")
        .sortWithinPartitions("shard", "copy", F.col("index").isNull())
        .mapInArrow(_probe, "doc_id bigint, line binary")
    )


def without_lines(found: dict) -> dict:
    """``text`` less the lines whose hash is in ``lines``, with its number of lines and of those dropped."""
    lines = (found["text"] or b"").split(b"\n")
    drop = set(found["lines"] or ())
    kept = [line for line in lines if line_hash(line) not in drop] if drop else lines
    return {"text": b"\n".join(kept).decode(), "n_lines": len(lines), "n_dropped": len(lines) - len(kept)}


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with each repeated line left only in the document with the smallest id, plus ``n_lines`` and ``n_dropped``.

    ``n_lines`` counts before dropping. A null or empty text is one empty line.
    Rows that repeat an id are one document; a row without an id keeps its lines.
    Input columns of the new names are replaced.
    """
    drops = repeated_lines(docs).groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line").alias("_lines"))
    arrow = pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())])
    clean = each_value(lambda: without_lines, "struct<text:string,n_lines:bigint,n_dropped:bigint>", arrow)
    rows = docs.select("doc_id", "text", F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("_row"))
    cleaned = rows.join(drops, F.col("doc_id").cast("long") == F.col("_id"), "left").select(
        "_row", clean(F.struct(F.col("text").cast("binary").alias("text"), F.col("_lines").alias("lines"))).alias("_new")
    )
    row = F.col("_row").withField("text", F.col("_new.text"))
    out = without(cleaned.select(row.alias("_row"), "_new").select("_row.*", "_new"), "n_lines", "n_dropped")
    return out.select(*[F.col(f"`{c}`") for c in out.columns if c != "_new"], "_new.n_lines", "_new.n_dropped")


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many of them other documents had first, and the digest of the text that is left."""
    cleaned = drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
