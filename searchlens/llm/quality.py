"""Quality classifier by compression.

Two zstandard dictionaries are built, from good and from bad labelled texts. A
text resembles the side whose dictionary compresses it better; the normalised
difference of the two sizes, with the compression ratio beside it, becomes a
score between 0 and 1 by logistic calibration on labelled texts that the
dictionaries have not seen.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchlens.llm.texts import checkpointed, each_value, read_table, without

# The longest stretch compressed at once, so that a long text is compared with
# the dictionaries all the way and not with its own beginning.
CHUNK_BYTES = 4096
DICTIONARY_BYTES = 110 * 1024
# Labelled documents of each quality that the classifier is fitted on, at most.
SAMPLE_TEXTS = 3000


def chunks(text: bytes) -> list[bytes]:
    return [text[i : i + CHUNK_BYTES] for i in range(0, len(text), CHUNK_BYTES)]


@functools.lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = None
    if dictionary:
        data = zstandard.ZstdCompressionDict(dictionary)
        data.precompute_compress(level=3)
    return zstandard.ZstdCompressor(
        level=3, dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False
    )


def features(text: bytes, good: bytes, bad: bytes) -> list[float]:
    """Normalised size differences and compression ratio of a whole text, and their products."""
    with_good, with_bad = (sum(map(len, map(_compressor(d).compress, chunks(text)))) for d in (good, bad))
    size = len(text) + 50
    share = (with_bad - with_good) / (with_bad + with_good + 20)
    ratio = min(with_good, with_bad) / size
    return [1.0, share, (with_bad - with_good) / size, ratio, ratio * ratio, share * share, share * ratio]


@dataclass(frozen=True)
class QualityModel:
    """The two dictionaries and the calibration; small enough to travel with each task."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def score(self, text: bytes) -> float:
        """How likely ``text`` is labelled good, from 0 to 1."""
        margin = float(np.dot(self.weights, features(text, self.good, self.bad)))
        return float(1 / (1 + np.exp(-min(max(margin, -30.0), 30.0))))


def _dictionary(texts: list[bytes]) -> bytes:
    """A dictionary for ``texts``; where they are too few to train one, the texts themselves."""
    samples = [chunk for text in texts for chunk in chunks(text)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _calibrate(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a ridge-regularised logistic regression, by Newton's method."""
    mean, spread = x.mean(0), x.std(0) + 1e-9
    mean[0], spread[0] = 0.0, 1.0
    z = (x - mean) / spread
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        hessian = (z * (p * (1 - p) + 1e-6)[:, None]).T @ z + 1e-2 * np.eye(len(w))
        w -= np.linalg.solve(hessian, z.T @ (p - y) + 1e-2 * w)
    w = w / spread
    w[0] -= w[1:] @ mean[1:]
    return w


def fit_quality(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> QualityModel:
    """Fit on at most ``sample_texts`` labelled documents of each quality, chosen by a hash of their id.

    Their texts are read whole. Every other one goes into the dictionaries; the
    rest calibrate the score, and only their features leave the tasks. Rows of
    ``labels`` without an id or a quality are passed over. With one quality only,
    every score is that quality; with none, every score is 1, so an unlabelled
    corpus stays whole.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").distinct()
    order = [F.xxhash64(F.col("doc_id").cast("string")), F.col("doc_id")]
    chosen = [known.where(F.col("quality") == q).orderBy(*order).limit(sample_texts) for q in (0, 1)]
    place = F.row_number().over(Window.partitionBy("quality").orderBy(*order, "text"))
    sample = checkpointed(
        docs.where("text is not null")
        .select("doc_id", "text")
        .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
        .orderBy(*order, "text")
        .limit(2 * sample_texts)  # a repeated id could bring more
        .select("quality", F.col("text").cast("binary").alias("text"), place.alias("place"))
    )
    counts = dict(sample.groupBy("quality").count().collect())
    if min(counts.get(0, 0), counts.get(1, 0)) < 2:
        certain = -30.0 if counts.get(0) and not counts.get(1) else 30.0
        return QualityModel(b"", b"", (certain, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0))
    learned = sample.where("place % 2 = 1").orderBy("place")
    good, bad = (_dictionary([bytes(r.text) for r in learned.where(F.col("quality") == q).collect()]) for q in (1, 0))
    measure = each_value(lambda: lambda text: features(text, good, bad), "array<double>", pa.list_(pa.float64()))
    rest = sample.where("place % 2 = 0").select("quality", "place", measure("text").alias("x")).collect()
    rest.sort(key=lambda r: (r.quality, r.place))
    weights = _calibrate(np.array([r.x for r in rest]), np.array([float(r.quality) for r in rest]))
    return QualityModel(good, bad, tuple(map(float, weights)))


def quality_score(text: Column, model: QualityModel) -> Column:
    """The score of each whole text (null: as empty)."""
    return each_value(lambda: model.score, "double", pa.float64())(
        F.coalesce(text.cast("binary"), F.lit(b""))
    )


def held_out(doc_id: Column) -> Column:
    """The fifth of all ids that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


# A document scoring this much or more counts as good.
KEEP_SCORE = 0.3


def fit_from_tables(spark: SparkSession, folder: str, docs: DataFrame) -> QualityModel:
    """Fit on ``docs`` with the labels of the folder, less the held-out ids."""
    return fit_quality(docs, read_table(spark, folder, "labels").where(~held_out(F.col("doc_id"))))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its quality score, whether it was held out of the fit, and the verdict."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_from_tables(spark, folder, docs)
    scored = without(docs, "score").withColumn("score", quality_score(docs["text"], model))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"),
    )
