"""The whole corpus pipeline on small tables. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import sys

import numpy as np
import pytest

import gridcast
from gridcast.llm.language_id import trigram_counts
from gridcast.session import fresh_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id int, _copies string"


@pytest.fixture(scope="module")
def pipeline():
    sys.path.insert(0, os.path.dirname(os.path.dirname(gridcast.__file__)))
    import corpus_pipeline
    return corpus_pipeline


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("bdfklmnrst") + r.choice("aeiou") for _ in range(r.randint(1, 4))) for _ in range(n))


def test_documents_become_token_files(spark, pipeline):
    folder = fresh_dir(spark, "corpus")
    leak = prose(1, 40)
    texts = {i: prose(100 + i, 200) for i in range(30)}
    texts |= {30: texts[3], 31: texts[4] + " more", 32: f"{prose(7, 50)} {leak} {prose(8, 50)}", 33: "1 2 3 !", 34: None}
    rows = [(i, t, "xx" if i % 2 else None, "web" if i % 3 else None, 0, 1, "x") for i, t in texts.items()]
    spark.createDataFrame([*rows, rows[5]], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    tokens = pipeline.run(spark, folder)
    assert tokens.columns[:3] == ["doc_id", "start", "n_tokens"]
    # Copies, the leak and texts without a letter are gone; the mix leaves out or repeats whole documents.
    assert {r.doc_id for r in tokens.collect()} <= set(range(30))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert sorted(r.doc_id for r in docs.collect()) == list(range(30))


def test_language_of_a_text_is_detected_once(spark, pipeline):
    docs = spark.createDataFrame([(i, prose(i, 50), "xx" if i % 2 else "yy") for i in range(20)], "doc_id long, text string, lang string")
    kept = pipeline.keep_known_languages(spark, docs, "")
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_empty_documents(spark, pipeline):
    folder = fresh_dir(spark, "corpus")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert pipeline.run(spark, folder).collect() == []


def test_language_features_do_not_depend_on_neighbours():
    alone = trigram_counts(["the wind"])[0]
    assert np.array_equal(alone, trigram_counts(["the wind", "a storm"])[0])
    assert np.array_equal(alone, trigram_counts(["a storm", "the wind"])[1])
