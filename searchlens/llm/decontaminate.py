"""Benchmark decontamination: a prefix-filtered join of documents with benchmark items.

Every stretch of ``WINDOW`` consecutive words of an item is a window (a shorter
item is one window). A document can only hold a window if it holds the window's
rarest word, so that word alone is looked up. Where it occurs, its place in the
window fixes where the window would begin; positions that would overrun the
document are dropped and the rest is compared word for word.

A benchmark of bounded size is held by every task. A larger one is joined as a
table: each window, of items and documents alike, is keyed by its few rarest words,
their places and its length, and windows of equal key are compared as a whole.
"""

from __future__ import annotations

import functools
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.llm.texts import checkpointed, each_value, read_table, without

WINDOW = 13
# Benchmark text that every task may hold; a larger benchmark is joined as a table.
HELD_BYTES = 4 * 1024 * 1024
# Rarest words of a window that make up its join key.
PREFIX_WORDS = 3
# Word counts, by hash, that rank words by rarity.
RANKS = 1 << 16
# Bits of the table that tells which keys the benchmark may have (8 MB), and of one row of it.
KEY_BITS, ROW_BITS = 1 << 26, 1 << 15
# Parts that the documents' share of one frequent window is split into.
SALTS = 16
# Windows that are ranked at once.
_RANKED = 1 << 15
WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

# Words are runs of ASCII letters, digits and all other scripts; A-Z is folded.
_FOLD = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if c >= 0x80 or 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A else 0x20
    for c in range(256)
)

RESULT_DDL = "struct<n_words:bigint,hits:array<struct<start:int,end:int>>,items:array<string>>"
RESULT = pa.struct(
    [
        ("n_words", pa.int64()),
        ("hits", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        ("items", pa.list_(pa.string())),
    ]
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


class WindowIndex:
    """The windows of some items, found by their rarest word."""

    def __init__(self, items: tuple[tuple[str | None, bytes], ...]):
        worded = [(item, words_of(text)) for item, text in items]
        frequency = Counter(word for _, words in worded for word in words)
        windows: dict[bytes, set] = defaultdict(set)
        starts: dict[bytes, set] = defaultdict(set)
        for item, words in worded:
            size = min(WINDOW, len(words))
            for i in range(len(words) - size + 1 if size else 0):
                window = words[i : i + size]
                windows[b" ".join(window)].add(item)
                offset = min(range(size), key=lambda k: (frequency[window[k]], window[k]))
                starts[window[offset]].add((offset, size))
        self.windows = dict(windows)
        self.starts = {word: sorted(places) for word, places in starts.items()}

    def find(self, text: bytes) -> dict:
        """Number of words, merged word intervals inside occurring windows, and the windows' items."""
        words = words_of(text)
        spans, items = [], set()
        if not self.starts.keys().isdisjoint(words):
            for place, found in enumerate(map(self.starts.get, words)):
                for offset, size in found or ():
                    start = place - offset
                    if start < 0 or start + size > len(words):
                        continue
                    owners = self.windows.get(b" ".join(words[start : start + size]))
                    if owners:
                        items |= owners
                        spans.append((start, start + size))
        merged: list[dict] = []
        for start, end in sorted(spans):
            if merged and start <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], end)
            else:
                merged.append({"start": start, "end": end})
        return {"n_words": len(words), "hits": merged, "items": sorted(items - {None})}


@functools.lru_cache(maxsize=1)
def _index(items: tuple) -> WindowIndex:
    return WindowIndex(items)


def window_keys(words: list[bytes], size: int, counts: np.ndarray) -> np.ndarray:
    """The join key of each window of ``size`` words: its rarest words, where they stand, and the size.

    Equal windows have equal keys, whatever text they stand in.
    """
    known = {word: xxhash.xxh64_intdigest(word) for word in set(words)}
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    rarity = np.minimum(counts[hashes % np.uint64(RANKS)], (1 << 31) - 1).astype(np.uint64) << np.uint64(32)
    rarity |= hashes >> np.uint64(32)
    keys = np.full(max(0, len(words) - size + 1), size, np.uint64)
    for i in range(0, len(keys), _RANKED):
        part = slice(i, i + _RANKED)
        ranked = np.argsort(np.lib.stride_tricks.sliding_window_view(rarity, size)[part], axis=1, kind="stable")
        for place in ranked[:, :PREFIX_WORDS].T:
            word = hashes[np.arange(i, i + len(place)) + place]
            mixed = (keys[part] ^ word) * np.uint64(0x9E3779B97F4A7C15) + place.astype(np.uint64)
            keys[part] = mixed ^ mixed >> np.uint64(29)
    return keys.view(np.int64)


def _windows_of(
    text: bytes, sizes: list[int] | None, counts: np.ndarray, wanted: np.ndarray | None = None
) -> list[dict]:
    """Windows of the given sizes (None: those of an item) whose keys are among the ``wanted`` bits."""
    words = words_of(text)
    found = []
    for size in sizes or [min(WINDOW, len(words))] * bool(words):
        keys = window_keys(words, size, counts)
        places = np.arange(len(keys))
        if wanted is not None:
            bits = keys % KEY_BITS
            places = np.flatnonzero(wanted[bits >> 3] >> (bits & 7).astype(np.uint8) & 1)
        for start, key in zip(places.tolist(), keys[places].tolist()):
            window = b" ".join(words[start : start + size])
            found.append({"start": start, "end": start + size, "key": key, "window": window})
    return found


_WINDOWS_DDL = "array<struct<start:int,end:int,key:bigint,window:binary>>"
_WINDOWS = pa.list_(
    pa.struct([("start", pa.int32()), ("end", pa.int32()), ("key", pa.int64()), ("window", pa.binary())])
)


def _word_counts(items: DataFrame) -> np.ndarray:
    """How often the words of each hash value occur in the items."""

    def ranks(text: bytes) -> list[int]:
        return [xxhash.xxh64_intdigest(word) % RANKS for word in words_of(text)]

    rank = each_value(lambda: ranks, "array<int>", pa.list_(pa.int32()))
    counts = np.zeros(RANKS, np.int64)
    found = items.select(F.explode(rank(F.col("text").cast("binary"))).alias("rank")).groupBy("rank").count().collect()
    for row in found:
        counts[row.rank] = row["count"]
    return counts


def _wanted_bits(windows: DataFrame) -> np.ndarray:
    """A table of ``KEY_BITS`` bits, set where a window has a key with that remainder."""
    rows = (
        windows.select((F.pmod("key", F.lit(KEY_BITS)) + 1).alias("bit"))  # both bitmap functions count from 1
        .groupBy(F.bitmap_bucket_number("bit").alias("row"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    )
    table = np.zeros(KEY_BITS // 8, np.uint8)
    for row in rows.toLocalIterator():
        start = (row.row - 1) * ROW_BITS // 8
        table[start : start + ROW_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return table


def _found_by_join(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(text_key, hits, items) of every distinct text of ``docs`` that holds a window of ``items``."""
    counts = _word_counts(items)
    split = each_value(lambda: lambda text: _windows_of(text, None, counts), _WINDOWS_DDL, _WINDOWS)
    windows = checkpointed(
        items.select("item", F.explode(split(F.col("text").cast("binary"))).alias("w"))
        .select("item", "w.key", "w.window", (F.col("w.end") - F.col("w.start")).alias("size"))
        .distinct()
    )
    sizes = sorted(row.size for row in windows.select("size").distinct().collect())
    wanted = _wanted_bits(windows)
    look = each_value(lambda: lambda text: _windows_of(text, sizes, counts, wanted), _WINDOWS_DDL, _WINDOWS)
    seen = (
        docs.where("text is not null")
        .select(_text_key(F.col("text")).alias("text_key"), F.explode(look(F.col("text").cast("binary"))).alias("w"))
        .select("text_key", "w.*", F.pmod(F.xxhash64("text_key"), F.lit(SALTS)).alias("salt"))
    )
    salted = windows.select("item", "key", "window", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    return (
        seen.join(salted, ["key", "window", "salt"])
        .groupBy("text_key")
        .agg(F.collect_set(F.struct("start", "end")).alias("hits"), F.collect_set("item").alias("items"))
    )


def _text_key(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, held_bytes: int = HELD_BYTES) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` and ``items``: the benchmark windows found in each whole text.

    ``hits`` lists word intervals (end exclusive) and ``items`` the ids whose
    windows occur, as sorted strings. Input columns of those names are replaced.
    A null text has no words; an item without an id marks words but is not listed.
    A benchmark of up to ``held_bytes`` of text is held by every task. A larger
    one is joined with the documents, which are read twice whatever its size.
    """
    out = without(docs, "n_words", "hits", "items")
    names = [F.col(f"`{c}`") for c in out.columns]
    result = "_found" + "_" * max(map(len, out.columns))  # longer than any name in use
    items = benchmark.where("text is not null").select(F.col("item_id").cast("string").alias("item"), "text").distinct()
    if (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) <= held_bytes:
        held = tuple(sorted(((r.item, r.text.encode()) for r in items.collect()), key=str))
        find = each_value(lambda: _index(held).find, RESULT_DDL, RESULT)
        found = out.withColumn(result, find(F.coalesce(F.col("text").cast("binary"), F.lit(b""))))
        return found.select(*names, f"{result}.*")
    found = _found_by_join(out, items).select(
        F.col("text_key").alias(f"{result}key"), F.struct("hits", F.array_sort("items").alias("items")).alias(result)
    )
    joined = out.join(found, _text_key(out["text"]) == found[f"{result}key"], "left")
    none = F.from_json(F.lit('{"hits":[],"items":[]}'), "hits array<struct<start:int,end:int>>, items array<string>")
    return joined.select(
        *names,
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("n_words"),
        F.coalesce(F.col(result), none)["hits"].alias("hits"),
        F.coalesce(F.col(result), none)["items"].alias("items"),
    )


def hit_words(hits: Column) -> Column:
    """How many words lie inside the intervals; overlapping ones count once."""
    ordered = F.array_sort(hits)
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        ordered,
        start,
        lambda s, h: F.struct(
            F.greatest(s["end"], h["end"]).alias("end"),
            (s["n"] + F.greatest(F.lit(0), h["end"] - F.greatest(s["end"], h["start"]))).alias("n"),
        ),
        lambda s: s["n"],
    )


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """A twentieth or more of the words come from benchmark windows."""
    return (n_hit > 0) & (n_hit * 20 >= n_words)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside benchmark windows, the items found and the verdict."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark(docs, read_table(spark, folder, "benchmark")).withColumn("n_hit", hit_words(F.col("hits")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )
