"""Sharding by a hierarchical weighted hash tree.

A document descends from the root through region and rack to its shard. At each
level every child draws ``-ln(hash) / weight`` and the smallest draw wins, so a
child receives its share of the weight, and a changed weight moves documents only
into or out of the subtree that changed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchlens.llm.texts import read_table, without

SHARDS = 24
SHARDS_PER_RACK = 4
RACKS_PER_REGION = 3
# Parts in which the rows of a shard are numbered; shards x cells bounds the broadcast offsets.
CELLS = 512


@dataclass(frozen=True)
class Node:
    """A shard (with its number) or a group of nodes."""

    name: str
    children: tuple[Node, ...] = ()
    shard: int | None = None
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def _group(prefix: str, nodes: list[Node], size: int) -> list[Node]:
    return [Node(f"{prefix}{i // size}", tuple(nodes[i : i + size])) for i in range(0, len(nodes), size)]


def shard_tree(shards: int, founding: int = SHARDS) -> Node:
    """Racks of 4 shards and regions of 3 racks for the ``founding`` shards; each later shard opens a region.

    A shard that is its own region takes documents only into itself. Placed in
    an old rack it would raise the weight of that rack and region too, and draw
    documents into their other shards.
    """
    leaves = [Node(f"shard{i}", shard=i) for i in range(shards)]
    racks = _group("rack", leaves[:founding], SHARDS_PER_RACK)
    return Node("root", tuple(_group("region", racks, RACKS_PER_REGION) + leaves[founding:]))


def _draw(key: Column, node: Node) -> Column:
    """The node's weighted draw for a key: smaller for luckier and for heavier nodes."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(node.name)), 11).cast("double")
    return -F.log((bits + 0.5) / F.lit(float(1 << 53))) / F.lit(node.weight)


def place(key: Column, node: Node) -> Column:
    """The shard that ``key`` reaches below ``node``; a null key has its own fixed place."""
    if not node.children:
        return F.lit(node.shard)
    if len(node.children) == 1:
        return place(key, node.children[0])
    draws = [F.struct(_draw(key, child).alias("draw"), F.lit(i).alias("child")) for i, child in enumerate(node.children)]
    if all(child.shard is not None for child in node.children):
        return F.element_at(F.array(*[F.lit(c.shard) for c in node.children]), F.array_min(F.array(*draws))["child"] + 1)
    # The winner is bound once, as the only element of an array, for the branches below.
    return F.transform(
        F.array(F.array_min(F.array(*draws))["child"]),
        lambda won: F.coalesce(*[F.when(won == i, place(key, child)) for i, child in enumerate(node.children)]),
    )[0]


def assign_shards(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard``, decided by ``key`` and the number of shards alone.

    Repeated keys share a shard, and so do rows without a key. An input column
    ``shard`` is replaced.
    """
    return without(docs, "shard").withColumn("shard", place(docs[key], shard_tree(shards)))


def number_rows(sharded: DataFrame, key: str, *order: str) -> DataFrame:
    """``sharded`` with ``slot``: its place within its shard, gapless from 0.

    Each shard is numbered in ``CELLS`` parts chosen by a hash of the key, at the
    same time; the part sizes then shift the numbers. Rows equal in key and
    ``order`` get their slots in any order.
    """
    cell = F.pmod(F.xxhash64(F.lit("cell"), F.col(key)), F.lit(CELLS)).cast("int")
    rows = without(sharded, "slot", "_cell").withColumn("_cell", cell)
    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy("shard", "_cell")
        .agg(F.count("*").alias("n"))
        .select("shard", "_cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_offset"))
    )
    within = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy(key, *order)) - 1
    return (
        rows.withColumn("slot", within.cast("long"))
        .join(F.broadcast(offsets), ["shard", "_cell"])
        .withColumn("slot", F.col("slot") + F.col("_offset"))
        .drop("_cell", "_offset")
    )


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size in a shard file, its shard and slot, and its shard once one more shard is added."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = number_rows(assign_shards(docs), "doc_id", "size", "text_crc32")
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        place(F.col("doc_id"), shard_tree(SHARDS + 1)).alias("grown_shard"),
    )
