"""Packed sequences hold every token once, and the same ids as the tokenizer gives. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridcast.llm.packing import CLASSES, END_ID, LEAST_GAP, HarmonicPacker, WordEncoder, pack_documents

SCHEMA = "doc_id long, text string, sequence_id string, ids int"


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("lengths", [
    [], [1], [64], [63, 65, 1, 128], [200, 7], [1] * 300, [33] * 50,
    [random.Random(5).randint(1, 90) for _ in range(2000)], [random.Random(6).choice([3, 31, 40, 500]) for _ in range(999)]])
def test_every_token_has_one_place(lengths):
    packer = HarmonicPacker(64)
    pieces = [p for i, n in enumerate(lengths) for p in packer.add(i, n)] + list(packer.finish())
    places, used = defaultdict(list), defaultdict(list)
    for document, start, length, sequence, offset in pieces:
        places[document] += range(start, start + length)
        used[sequence] += range(offset, offset + length)
    assert {i: sorted(p) for i, p in places.items()} == {i: list(range(n)) for i, n in enumerate(lengths)}
    for taken in used.values():
        assert sorted(taken) == list(range(len(taken))) and len(taken) <= 64
    padded = [64 - len(t) for t in used.values() if len(t) & (len(t) - 1)]
    # Only gaps below the least worth filling stay open, but for those of the last sequences.
    assert sum(p >= LEAST_GAP for p in padded) <= 8


def test_documents_of_one_class_share_sequences():
    packer = HarmonicPacker(4096)
    pieces = [p for i in range(12) for p in packer.add(i, 1300)]
    by_sequence = defaultdict(int)
    for _, _, length, sequence, _ in pieces:
        by_sequence[sequence] += length == 1300
    assert set(by_sequence.values()) == {3}
    assert CLASSES >= 3


def test_pieces_hold_the_ids_of_the_tokenizer(spark, tokenizer_path):
    r = random.Random(1)
    texts = [None, "", " \n ", "One two  three", "It's 42 °C, isn't it?\x1f x", "été <|endoftext|> ΑΣ\tΑΣ. 日本語",
             "don'\nt <|end\noftext|>", " ".join(r.choice(["storm", "wind", "Price", "99", "über"]) for _ in range(9000))]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    docs = spark.createDataFrame([(*row, "other", 1) for row in rows], SCHEMA).repartition(2)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    got = defaultdict(bytes)
    pieces = pack_documents(docs, tokenizer_path).orderBy("doc_id", "start").collect()
    for p in pieces:
        got[p.doc_id] += bytes(p.ids)
        assert len(p.ids) == 4 * p.length
    for i, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID], "<u4").tobytes()
        if i == 3:  # the row is there twice, and its pieces come mixed
            assert sorted(got[3]) == sorted(ids * 2)
        else:
            assert got[i] == ids
    assert all(p.doc_tokens >= p.start + p.length for p in pieces)


def test_words_of_all_kinds(tokenizer_path):
    encoder, tokenizer = WordEncoder(tokenizer_path), Tokenizer.from_file(tokenizer_path)
    r = random.Random(2)
    signs = "".join(map(chr, [*range(33, 127), *range(161, 383)])) + "'s'll<|\u0301日Σ"
    for _ in range(20_000):
        word = "".join(r.choice(signs) for _ in range(r.randint(1, 8)))
        if word.split() == [word]:
            want = tokenizer.encode(word, add_special_tokens=False).ids
            assert encoder.encode(word) == np.array(want, "<u4").tobytes(), word


def test_empty_table(spark, tokenizer_path):
    assert pack_documents(spark.createDataFrame([], SCHEMA), tokenizer_path).collect() == []
