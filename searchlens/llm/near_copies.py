"""Near-copies by SimHash and covering locality-sensitive hashing.

A text's fingerprint has a bit set where most hashes of its word shingles have
it. Two fingerprints are linked if they differ in at most ``RADIUS`` bits. For
radius r, 2^(r+1) - 1 structured bit masks are used: whatever r bits two
fingerprints differ in, some mask leaves all of them out, so every such pair
meets in the bucket of some mask. Linked fingerprints form classes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.llm.texts import each_value, read_table
from searchlens.session import storage_root

SHINGLE_WORDS = 4
RADIUS = 4
# Fingerprints of one bucket that are compared in one place; a larger bucket is compared block against block.
BLOCK = 2048
# Shingles whose bits are counted at once.
_COUNTED = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of a whole text; without words it is 0.

    Words are split at ASCII white space and A-Z is folded. A text shorter than
    a shingle is one shingle.
    """
    words = text.lower().split()
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: max(1, len(words) - shingle_words + 1)].tolist()
    ends = ends[shingle_words - 1 :].tolist() or [len(joined)]
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends)], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _COUNTED):
        part = hashes[i : i + _COUNTED].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def covering_masks(radius: int = RADIUS) -> list[int]:
    """Signed 64-bit masks such that any ``radius`` bit positions are all left out by one of them.

    Each position has a non-zero vector of radius + 1 bits, and each non-zero
    vector gives a mask: the positions whose vectors have an odd product with it.
    Fewer than radius + 1 vectors always leave one that is orthogonal to them all.
    """
    vectors = (1 << (radius + 1)) - 1
    masks = [
        sum(1 << i for i in range(64) if ((i % vectors + 1) & v).bit_count() % 2) for v in range(1, vectors + 1)
    ]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def spanning_links(prints: list[int], radius: int = RADIUS) -> list[dict]:
    """Links that connect the given fingerprints as all pairs within ``radius`` bits would: one less than each class has."""
    rest = np.unique(np.array(prints, np.int64))
    links = []
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count((rest ^ at).view(np.uint64)) <= radius
            if near.any():
                links += [{"a": int(x), "b": int(at)} for x in rest[near]]
                reached += list(rest[near])
                rest = rest[~near]
    return links


def link_fingerprints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect the distinct ``fingerprint`` values of ``prints`` within ``radius`` bits."""
    masks = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in covering_masks(radius)])
    keyed = prints.select("fingerprint", F.posexplode(masks).alias("mask", "bucket"))
    crowded = keyed.groupBy("mask", "bucket").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    groups = (
        keyed.join(crowded, ["mask", "bucket"])
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", other)
        .select("mask", "bucket", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"), "fingerprint")
        .repartition("mask", "bucket", "p", "q")
        .groupBy("mask", "bucket", "p", "q")
        .agg(F.collect_list("fingerprint").alias("prints"))
    )
    link = each_value(
        lambda: lambda found: spanning_links(found, radius),
        "array<struct<a:bigint,b:bigint>>",
        pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])),
    )
    return groups.select(F.explode(link("prints")).alias("link")).select("link.*").distinct()


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): the smallest node it is connected with.

    Alternates two steps until nothing changes: tie larger neighbours to the
    smallest one, then smaller neighbours. Minima are aggregated before they are
    joined back, so a node with very many links is never gathered in one place.
    """

    def tied(edges: DataFrame) -> DataFrame:
        """Every neighbour ``b`` of ``a`` with the smallest of them and ``a``, as (a, b, low)."""
        low = edges.groupBy("a").agg(F.min("b").alias("low")).checkpoint()
        return edges.join(low, "a").withColumn("low", F.least("a", "low"))

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").checkpoint()
    before = None
    while before != (now := state(edges)):
        before = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = tied(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct().checkpoint()
        rest = tied(edges)
        edges = (
            rest.select("a", F.col("low").alias("b"))
            .union(rest.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b")))
            .distinct()
            .checkpoint()
        )
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def _text_hash(text: Column) -> Column:
    return F.xxhash64(F.lit(7), text)


def _id_hash(doc_id: Column) -> Column:
    """A key that is never null, so that it can be joined and grouped by alike."""
    return F.xxhash64(doc_id.isNull(), doc_id)


def near_copy_classes(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """(doc_id, text_hash, fingerprint, root, component_id), one row for each row of ``docs``.

    Rows of a class share ``root``, and ``component_id`` is their smallest
    ``doc_id``. Texts are read whole; null, empty and blank ones have fingerprint
    0 and are linked like any others. Repeated rows stay in one class.
    """
    storage_root(docs.sparkSession)  # where checkpoints go
    make_print = each_value(lambda: lambda text: fingerprint(text, shingle_words), "bigint", pa.int64())
    rows = docs.select(
        "doc_id",
        _text_hash(F.col("text")).alias("text_hash"),
        make_print(F.coalesce(F.col("text").cast("binary"), F.lit(b""))).alias("fingerprint"),
    ).checkpoint()
    prints = (
        rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).checkpoint()
    )
    roots = connected(link_fingerprints(prints, radius)).withColumnRenamed("node", "fingerprint")
    grouped = (
        prints.join(roots, "fingerprint", "left")
        .where("n > 1 or root is not null")
        .select("fingerprint", F.coalesce("root", "fingerprint").alias("root"), "first")
    ).checkpoint()
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id")).checkpoint()
    classes = grouped.drop("first").join(smallest, "root").checkpoint()
    return rows.join(classes, "fingerprint", "left").select(
        "doc_id",
        "text_hash",
        "fingerprint",
        F.coalesce("root", "fingerprint").alias("root"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one row of each class: that of the smallest ``doc_id``. Columns stay as they are."""
    kept = (
        near_copy_classes(docs, shingle_words, radius)
        .groupBy("root")
        .agg(F.min(F.struct("doc_id", "text_hash")).alias("one"))
        .select(_id_hash(F.col("one.doc_id")).alias("_class_id"), F.col("one.text_hash").alias("_class_hash"))
    )
    keyed = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("_row"),
        _id_hash(docs["doc_id"]).alias("_class_id"),
        _text_hash(docs["text"]).alias("_class_hash"),
    )
    # An exactly repeated row matches as often as it occurs. Both steps need the same partitioning, so texts move once.
    return keyed.join(kept, ["_class_id", "_class_hash"]).dropDuplicates(["_class_id", "_class_hash"]).select("_row.*")


def near_copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and the smallest document it is linked with."""
    return near_copy_classes(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
