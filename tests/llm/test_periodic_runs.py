"""Periodic runs against a search by definition. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from gridcast.llm.periodic_runs import periodic_runs, run_report, text_runs

SCHEMA = "doc_id long, text string, runs string, length int"


def runs_by_definition(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def made_up_words(r: random.Random) -> list[bytes]:
    words = [b"%d" % r.randrange(r.choice([1, 2, 3, 20])) for _ in range(r.choice([0, 1, 5, 6, 7, 40, 150]))]
    for _ in range(r.randint(0, 3)):  # repeat a stretch of them
        if len(words) > 8:
            start, period = r.randrange(len(words)), r.randint(1, 12)
            for i in range(start, r.randint(start, len(words))):
                words[i] = words[start + (i - start) % period]
    return words


@pytest.mark.parametrize("seed", range(200))
def test_runs_of_random_texts(seed):
    r = random.Random(seed)
    texts = [made_up_words(r) for _ in range(r.randint(1, 6))]
    assert text_runs(texts) == [runs_by_definition(t) for t in texts]


def test_long_texts():
    assert text_runs([[b"a"] * 200_000]) == [[(0, 200_000, 1)]]
    words = [b"%d" % (i * i % 977) for i in range(30_000)]  # repeats itself after 977 words
    assert text_runs([words]) == [[(0, 30_000, 977)]]


def test_report(spark):
    rows = [(1, "x a b a b a b a b y"), (2, "no  no\tno no\nno no no"), (3, None), (4, " "), (5, "No no no no no no"),
            (6, "a b " * 6), (None, "z z z z z z"), (1, "x a b a b a b a b y")]
    docs = spark.createDataFrame([(*r, "other", 9) for r in rows], SCHEMA)
    assert {r.doc_id: r.collapsed for r in periodic_runs(docs).collect()} == {
        1: "x a b y", 2: "no", 3: "", 4: "", 5: "No no no no no no", 6: "a b", None: "z"}
    got = {r.doc_id: r for r in run_report(docs).collect()}
    sha = [hashlib.sha256(t.encode()).hexdigest() for t in ("1,8,2\n", "x a b y", "")]
    assert tuple(got[1]) == (1, 1, 1, 8, 2, 4000, sha[0], sha[1])
    assert tuple(got[3]) == (3, 0, None, None, None, None, sha[2], sha[2])
    assert run_report(docs).count() == len(rows)
    assert run_report(docs.limit(0)).collect() == []
