"""The corpus pipeline on a small folder of tables made up for the tests, odd rows included."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from searchlens.llm import bpe

needs_tokenizer = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Names that the operators use themselves.
CLASHING = ("score", "fingerprint", "root", "_row", "_found0", "hits", "N_Words", "replaced", "token_ids")


def _sentence(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(words))


def _tables(spark, folder: str, texts: dict, labels: list = ()) -> str:
    rows = [(i, text, "en", None, len(text or "")) for i, text in texts.items()]
    docs = spark.createDataFrame(rows, DOCS).withColumns({name: F.lit("own") for name in CLASHING})
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
    items = [("i1", _sentence(100, 20)), ("i2", None), (None, ""), ("i1", _sentence(100, 20))]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@needs_tokenizer
def test_stages_drop_copies_and_contamination_and_keep_the_rest(spark, scratch_dir):
    clean, copied = _sentence(1, 80), _sentence(2, 400)
    texts = {
        1: clean,
        2: copied,
        3: copied.upper(),
        4: _sentence(3, 60) + " " + _sentence(100, 20),
        5: None,
        6: "",
        7: "write to jane.doe7@mail.example.com " + _sentence(4, 90),
        8: _sentence(5, 60_000),
        9: _sentence(6, 2000) + " " + _sentence(100, 20),  # too small a share to count
    }
    folder = _tables(spark, scratch_dir, texts)
    out = corpus_pipeline.run(spark, folder)
    assert set(CLASHING) <= set(out.columns) and len(out.columns) == len(set(out.columns))
    rows = {r.doc_id: r for r in out.collect()}
    assert sorted(rows) == [1, 2, 5, 7, 8, 9]
    assert all(rows[i].text == texts[i] for i in (1, 2, 5, 8, 9))
    assert all(r[name] == "own" for r in rows.values() for name in CLASHING if name != "token_ids")
    assert "jane.doe7" not in rows[7].text and rows[7].text.endswith(_sentence(4, 90))
    assert rows[7].n_chars == len(rows[7].text)
    decoded = out.select("doc_id", "text", bpe.decode_bpe(F.col("token_ids")).cast("string").alias("back"))
    assert decoded.where("back != coalesce(text, '')").count() == 0


@needs_tokenizer
def test_no_documents_give_no_corpus(spark, scratch_dir):
    assert corpus_pipeline.run(spark, _tables(spark, scratch_dir, {})).count() == 0


def test_every_stage_but_the_last_returns_the_columns_it_was_given(spark, scratch_dir):
    folder = _tables(spark, scratch_dir, {1: _sentence(1, 80), 2: None})
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).schema.names == docs.columns


def test_credentials_are_removed_with_personal_data(spark):
    # Invented credentials and card number.
    docs = spark.createDataFrame([(1, "password=hunter22 4111111111111111", "en", None, 34), (2, None, None, None, None)], DOCS)
    first, second = corpus_pipeline.replace_personal_data(spark, docs, "").orderBy("doc_id").collect()
    assert first.text.startswith("password=[removed] ") and "4111111111111111" not in first.text
    assert first.n_chars == len(first.text) and second.text is None
