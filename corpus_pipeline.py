"""A training corpus from raw documents: good, distinct, uncontaminated, pseudonymised and tokenised texts.

``run(spark, folder)`` takes the ``documents`` of a folder of Parquet tables
through :data:`STAGES`. Each stage's result is written and read again, so a
lost executor costs at most the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.llm import bpe, decontaminate, near_copies, pseudonyms, quality
from searchlens.llm.secrets import mask_credentials
from searchlens.llm.texts import read_table
from searchlens.session import job_folder


def _packed(docs: DataFrame) -> DataFrame:
    """The text beside the whole row, so that no column of ``docs`` can clash with an operator's."""
    return docs.select("text", F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("_row"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier, fitted on the folder's labels, rejects."""
    model = quality.fit_from_tables(spark, sf_dir, docs)
    scored = _packed(docs).withColumn("score", quality.quality_score(F.col("text"), model))
    return scored.where(F.col("score") >= quality.KEEP_SCORE).select("_row.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-copies."""
    return near_copies.drop_near_copies(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a notable share of benchmark text."""
    found = decontaminate.find_benchmark(_packed(docs), read_table(spark, sf_dir, "benchmark"))
    n_hit = decontaminate.hit_words(F.col("hits"))
    return found.where(~decontaminate.is_contaminated(n_hit, F.col("n_words"))).select("_row.*")


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put pseudonyms in the place of personal data and remove credentials; ``n_chars`` follows the new text."""
    new = pseudonyms.pseudonymise(_packed(docs), pseudonyms.secret_key(spark))
    new = new.withColumn("text", mask_credentials(F.col("text")))
    row = F.col("_row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return new.select(row.alias("_row")).select("_row.*")


def add_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, packed unsigned 32-bit integers, to every document."""
    return bpe.with_tokens(docs)


STAGES = [
    ("quality", keep_good),
    ("near_copies", keep_distinct),
    ("decontamination", keep_uncontaminated),
    ("personal_data", replace_personal_data),
    ("tokens", add_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus built from the folder's documents."""
    docs, out = read_table(spark, sf_dir, "documents"), job_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
