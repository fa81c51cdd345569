"""Quality rules: text statistics and an n-gram likelihood ratio against a trusted target.

Words and word pairs are hashed into ``BUCKETS`` counts, once over the whole
corpus and once over trusted texts. A document's score is the mean logarithm of
how much likelier the trusted counts make its n-grams than the corpus counts do.
Every document is kept or dropped by the same fixed thresholds.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from searchlens.llm.texts import each_value, read_table, ship_package, without

BUCKETS = 1 << 16
# 8 MiB.
FILTER_BITS = 1 << 26
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_SCORE = -0.15

SYMBOLS = b"#*$%&|<>"

STATS = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "log_ratio": "double",
}


def ngram_buckets(words: list[bytes]) -> np.ndarray:
    """The buckets of all words and word pairs."""
    word = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    pair = word[:-1] * np.uint32(0x9E3779B1) + word[1:]
    return np.concatenate([word, pair ^ (pair >> np.uint32(15))]) & np.uint32(BUCKETS - 1)


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that the text holds twice or more, first occurrences included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    inside, end = 0, 0
    for start, window in enumerate(windows):
        if times[window] > 1:
            inside += start + 3 - max(start, end)
            end = start + 3
    return inside


def duplicate_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if not line.isspace() and line]
    return len(lines) - len(set(lines))


def text_stats(text: bytes, log_ratios: np.ndarray) -> dict:
    words = text.split()
    packed = b"".join(words)
    buckets = ngram_buckets(words)
    return {
        "n_words": len(words),
        "word_chars": len(packed.decode()),
        "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
        "n_dup_lines": duplicate_lines(text),
        "n_repeat_words": repeated_words(words),
        "log_ratio": float(log_ratios[buckets].mean()) if len(buckets) else 0.0,
    }


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-gram counts of all texts of a task: one row per bucket at most."""
    counts = np.zeros(BUCKETS, np.int64)
    found, held = [], 0
    for batch in batches:
        for text in batch.column(0):
            found.append(ngram_buckets(text.as_py().split()))
            held += len(found[-1])
            if held > 16 * BUCKETS:
                counts += np.bincount(np.concatenate(found), minlength=BUCKETS)
                found, held = [], 0
    counts += np.bincount(np.concatenate([np.zeros(0, np.uint32), *found]), minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])


def ngram_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket's n-grams occur in the column ``text``, which has bytes."""
    ship_package()
    counts = np.zeros(BUCKETS)
    counted = texts.select("text").mapInArrow(_count_ngrams, "bucket bigint, n bigint")
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row per bucket
        counts[row.bucket] = row.n
    return counts


def possibly_in(ids: DataFrame, doc_id: Column) -> Column:
    """Whether ``doc_id`` may be among the ``doc_id`` of ``ids``: always true where it is.

    The ids are folded into a bitmap of ``FILTER_BITS`` bits, whatever their
    number. With few ids, it turns almost all other documents away.
    """

    def slot(column: Column) -> Column:
        return F.pmod(F.xxhash64(column.cast("string")), F.lit(FILTER_BITS))

    at = slot(F.col("doc_id")) + 1  # bitmap buckets count from 1
    bitmaps = ids.groupBy(F.bitmap_bucket_number(at).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")
    )
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in bitmaps.collect():  # 4 KiB each, FILTER_BITS in all
        start = (row.bucket - 1) * len(row.bits)
        bits[start : start + len(row.bits)] = np.frombuffer(row.bits, np.uint8)

    @arrow_udf("boolean")
    def is_set(slots: pa.Array) -> pa.Array:
        n = slots.to_numpy()
        return pa.array((bits[n >> 3] >> (n & 7)) & 1 == 1)

    return is_set(slot(doc_id))


def fit_log_ratios(docs: DataFrame, trusted_ids: DataFrame) -> np.ndarray:
    """Per bucket, the log of its target share over its corpus share.

    The corpus counts cover every document, the target counts every one whose id
    is in ``trusted_ids`` (column ``doc_id``). Only texts that may be trusted are
    moved to be matched with the ids. Without trusted texts all ratios are 0.
    """
    ids = trusted_ids.where("doc_id is not null").select("doc_id").distinct()
    texts = docs.where("text is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
    # The ids grow with the corpus, so no task is sent all of them.
    trusted = texts.where("doc_id is not null").where(possibly_in(ids, F.col("doc_id"))).join(ids.hint("merge"), "doc_id")
    counts = np.stack([ngram_counts(texts), ngram_counts(trusted)])
    if not counts[1].any():
        return np.zeros(BUCKETS)
    shares = (counts + 1) / (counts.sum(1, keepdims=True) + BUCKETS)
    return np.log(shares[1] / shares[0])


def quality_stats(text: Column, log_ratios: np.ndarray) -> Column:
    """The statistics of :data:`STATS` for each whole text (null: as empty, all 0)."""
    arrow = pa.struct([(k, pa.float64() if v == "double" else pa.int64()) for k, v in STATS.items()])
    ddl = f"struct<{','.join(f'{k}:{v}' for k, v in STATS.items())}>"
    ratios = log_ratios.astype(np.float32)
    return each_value(lambda: lambda value: text_stats(value, ratios), ddl, arrow)(
        F.coalesce(text.cast("binary"), F.lit(b""))
    )


def apply_rules(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """``docs`` with the statistics of its texts, ``base_failed`` and ``kept``.

    A document fails the base rules with under ``MIN_WORDS`` words or over
    ``MAX_REPEAT_PERCENT`` percent repeated ones; others are kept from a mean
    log-likelihood ratio of ``MIN_SCORE``. Input columns of the new names are
    replaced.
    """
    out = without(docs, *STATS, "base_failed", "kept", "_stats")
    ratios = fit_log_ratios(docs, trusted_ids)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        out.withColumn("_stats", quality_stats(F.col("text"), ratios))
        .select(*[F.col(f"`{c}`") for c in out.columns], "_stats.*")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= MIN_SCORE))
    )


def rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the statistics of its whole text, whether base rules failed it and whether it is kept.

    The trusted target are the documents labelled good.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    trusted = read_table(spark, folder, "labels").where("quality = 1")
    return apply_rules(docs, trusted).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "log_ratio",
    )
