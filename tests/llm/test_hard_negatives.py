"""Mined negatives against all scores, worked out one by one. All vectors are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.llm import hard_negatives
from gridcast.llm.hard_negatives import walk_shared_list

SCHEMA = "id long, label string, vector array<double>, cluster int, bucket string"


def by_definition(rows, is_anchor):
    rows = sorted({r[0]: r for r in rows if None not in r and None not in r[2] and np.isfinite(r[2]).all()}.values())
    found = set()
    for i, label, vector in filter(is_anchor, rows):
        ranked = sorted((-int(np.dot(np.pad(v, (0, len(vector) - len(v))), vector)), j, other)
                        for j, other, v in rows if j != i)
        for own, j, _ in [r for r in ranked if r[2] == label][:5]:
            near = [r for r in ranked if r[2] != label and -50 * own <= -100 * r[0] <= -95 * own][:3]
            found |= {(i, j, n + 1, k, -own, -score) for n, (score, k, _) in enumerate(near)}
    return found


@pytest.fixture(scope="module")
def rows():
    r = random.Random(3)
    out = [(i, r.choice("aaabc"), [float(r.randint(-9, 9) + 12 * (k == i % 3)) for k in range(6)]) for i in range(300)]
    out += [(i, "b", [20.0, 1.0, 0.0, 0.0, 0.0, 0.0]) for i in range(300, 340)]   # one vector many times
    out += [(400, None, [1.0] * 6), (401, "a", None), (402, "a", [1.0, None, 1.0, 1.0, 1.0, 1.0]),
            (403, "a", [float("nan")] * 6), (404, "a", [float("inf")] * 6), (405, "b", [0.0] * 6), (406, "c", [30.0, 5.0]),
            (410, "lonely", [9.0] * 6), (None, "a", [1.0] * 6)]
    return [*out, out[0], out[20]]


@pytest.mark.parametrize("block", [None, 50])
def test_negatives_match_all_scores(spark, rows, monkeypatch, block):
    if block:  # many blocks of anchors and candidates instead of one
        monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 20)
        monkeypatch.setattr(hard_negatives, "CANDIDATE_BLOCK", block)
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    got = [tuple(r) for r in hard_negatives.hard_negatives(df, F.col("id") % 5 == 0).collect()]
    want = by_definition(rows, lambda r: r[0] % 5 == 0)
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 300


def test_no_rows(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.hard_negatives(df, F.col("id") % 5 == 0).collect() == []
    df = spark.createDataFrame([(1, "a", [1.0], 1, "x")], SCHEMA)
    assert hard_negatives.hard_negatives(df, F.lit(False)).collect() == []


def test_walk_stops_early_where_the_bound_allows_it():
    r = np.random.default_rng(1)
    candidates = r.normal(size=(50_000, 8)) + np.repeat(np.eye(8) * 40, 6250, axis=0)
    anchors = r.normal(size=(5, 8)) + 40 * np.eye(8)[0]
    seen = []

    def allowed(a, rows):
        seen.append(len(rows))
        return np.ones((len(a), len(rows)), bool)

    free = np.full((5, 1), np.inf)
    anchor, _, row, score = walk_shared_list(anchors, candidates, np.arange(50_000), -free, free, allowed, 3)
    scores = anchors @ candidates.T
    assert sorted(zip(anchor, row)) == sorted((a, c) for a in range(5) for c in np.argsort(-scores[a])[:3])
    assert sum(seen) < 25_000
