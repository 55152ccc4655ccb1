"""Operators on documents against plain Python versions. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridcast.llm import decontamination, language_id, personal_data, quality_rules
from gridcast.llm import source_mix, token_counts, token_files
from gridcast.llm.rans import decode_segment, encode_segment
from gridcast.session import fresh_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words int, size int, bucket int"


def prose(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choice("aeiou") + r.choice("bdfklmnrst") for _ in range(r.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, a shared passage, blank and null texts, a repeated row and odd characters."""
    base = prose(1, 200)
    near = [*base[:100], "changed", *base[101:]]
    passage = prose(2, 70)
    texts = [" ".join(base), " ".join(base).upper(), " ".join(near), "\n".join(near), " ".join(prose(3, 40) + passage),
             " ".join(passage + prose(4, 90)), None, "", "  \n\t ", "one", "One", "one two", "1 2 3 !!", "été <|endoftext|> 日本語\0 x",
             "mail a.b@example.com, c@d.e_f@g.h 10.0.0.1 1.2.3.400 4111 1111 1111 1111 +45 12 34 56 78",
             "9" * 3000 + " " + "x" * 3000, " ".join(prose(5, 30) * 3), "line one here\nline one here\n\nend"]
    out = [(i, t, ["en", None][i % 2], [None, "a", "b", "c"][i % 4], 0, 1, 2, 3) for i, t in enumerate(texts)]
    return [*out, out[0]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text, width):
    w = split((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return frozenset(tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))) if w else frozenset()


def test_benchmark_overlaps_tolerate_a_replaced_word(spark, none):
    item, other = prose(7, 30), prose(8, 30)
    leaked = [*prose(9, 20), *item[:12], "replaced", *item[13:], *prose(10, 20)]
    docs = spark.createDataFrame([(1, " ".join(leaked).title()), (2, " ".join(prose(11, 80))), (3, None), (4, ""), (None, " ".join(item))],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(other)), (9, None), (10, "too short"), (7, " ".join(item))],
                                  "item_id long, text string")
    got = decontamination.benchmark_overlaps(docs, bench).collect()
    assert [(r.doc_id, r.item_id, r.start, r.n_words, r.n_equal) for r in got] == [(1, 7, 20, 30, 29)]
    assert decontamination.benchmark_overlaps(none, bench).count() == 0


def test_benchmark_items_are_found_with_any_one_word_replaced(spark):
    items = {n: prose(1000 + n, n) for n in (15, 16, 17)}
    docs = spark.createDataFrame([(100 * n + i, " ".join([*prose(1100, 20), *item[:i], "replaced", *item[i + 1:], *prose(1200, 20)]))
                                  for n, item in items.items() for i in range(n)], "doc_id long, text string")
    bench = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.benchmark_overlaps(docs, bench).collect()}
    assert got == {(100 * n + i, n) for n in items for i in range(n)}


def test_benchmark_items_are_found_with_any_fifth_of_their_words_replaced(spark):
    item = prose(1300, 15)
    changed = [[f"new{i}" if i in places else w for i, w in enumerate(item)] for places in combinations(range(15), 3)]
    docs = spark.createDataFrame([(i, " ".join([*prose(1301, 20), *words, *prose(1302, 20)])) for i, words in enumerate(changed)],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert decontamination.benchmark_overlaps(docs, bench).count() == len(changed)


def test_a_single_word_is_no_leak(spark):
    docs = spark.createDataFrame([(1, "Yes, of course"), (2, "yes")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "Yes."), (2, "of course")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.benchmark_overlaps(docs, bench).collect()] == [(1, 2)]


def test_short_benchmark_items_are_found(spark):
    """Every length up to fourteen words: an exact copy, and one with a fifth of the words replaced."""
    items = {n: prose(600 + n, n) for n in range(2, 15)}
    texts = {}
    for n, item in items.items():
        texts[n] = [*prose(700 + n, 20), *item, *prose(800 + n, 20)]
        changed = [f"new{i}" if i in (0, n // 2)[:n // 5] else w for i, w in enumerate(item)]
        texts[100 + n] = [*prose(900 + n, 20), *changed]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.benchmark_overlaps(docs, bench).collect()}
    assert {(n, n) for n in items} <= got
    assert {(100 + n, n) for n in items} <= got


def test_source_mix_reaches_targets(spark, none):
    r = random.Random(1)
    rows = [(i, " ".join(["w"] * r.randint(0, 400)), r.choice(["a", "b", "b", "b", "b", "c", None])) for i in range(1500)]
    rows += [(9000, None, "a"), (9001, "", "only blank"), (9002, "w", "tiny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = source_mix.mix_sources(docs).collect()
    assert sorted(got) == sorted(source_mix.mix_sources(docs.repartition(7)).collect())
    size, taken, target = Counter(), Counter(), {}
    for x in got:
        assert 0 <= x.taken <= 3 * x["size"]
        size[x.source] += x["size"]
        taken[x.source] += x.taken
        target[x.source] = x.target
    order = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    expected, full = {}, set()
    while True:
        rest = sum(size.values()) - sum(3 * size[s] for s in full)
        level = rest / sum(weight[s] for s in order if s not in full)
        expected = {s: 3 * size[s] if s in full else level * weight[s] for s in order}
        more = {s for s in order if expected[s] > 3 * size[s]}
        if not more:
            break
        full |= more
    for s in order:
        assert target[s] == pytest.approx(expected[s])
        assert abs(taken[s] - target[s]) <= max(0.02 * target[s], 130)
    assert source_mix.mix_sources(none).count() == 0


def test_apportionment_follows_the_highest_quotients(spark):
    r = random.Random(3)
    for seats in (0, 1, 7, 50, 333):
        votes = [r.choice([0, 1, 5, 40, 1000]) for _ in range(9)] + [3]
        held = [0] * len(votes)
        for _ in range(seats):
            held[max(range(len(votes)), key=lambda i: (votes[i] / (2 * held[i] + 1), -i))] += 1
        table = spark.createDataFrame([(i, float(v), seats) for i, v in enumerate(votes)], "id int, votes double, seats long")
        got = source_mix.apportion(table, "votes", "seats", ["id"]).orderBy("id").collect()
        assert [x.quota for x in got] == held


def test_personal_data_matches_plain_patterns(docs, rows):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, value):
        d = [int(c) for c in re.sub("[^0-9]", "", value)][::-1]
        luhn = sum(n if i % 2 == 0 else sum(divmod(2 * n, 10)) for i, n in enumerate(d)) % 10 == 0
        return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in value.split(".")),
                "card": 16 <= len(d) <= 19 and luhn, "phone": 8 <= len(d) <= 15}[kind]

    got = personal_data.find_personal_data(docs).collect()
    assert len(got) == len(rows)
    texts = {r[0]: r[1] for r in rows}
    for r in got:
        for kind, pattern in patterns.items():
            assert [(x.start, x.end) for x in r[kind]] == [
                m.span() for m in re.finditer(pattern, texts[r.doc_id] or "") if valid(kind, m[0])], (r.doc_id, kind)


def test_every_number_of_a_long_text_is_found(spark):
    text = " ".join(f"a{i}, 10.0.{i % 256}.7;" for i in range(3000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    got = personal_data.find_personal_data(docs).first().ip
    assert [(x.start, x.end) for x in got] == [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text)]


def test_contexts_of_known_data_reveal_unknown_identifiers(spark):
    known = [(i, f"hello please write to user{i}@example.com today") for i in range(8)]
    docs = spark.createDataFrame([*known, (20, "now write to AB-99321 at once"), (21, "version number 12345 is out")], "doc_id long, text string")
    found = {r.doc_id: [x.value for x in r.id] for r in personal_data.find_personal_data(docs).collect()}
    assert found.pop(20) == ["AB-99321"] and not any(found.values())


def test_text_statistics(docs, rows):
    texts = {r[0]: r[1] for r in rows}
    for r in quality_rules.text_statistics(docs).collect():
        text = texts[r.doc_id] or ""
        w = split(text)
        seen = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
        lines = [x for x in text.split("\n") if split(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len({i + k for i in range(len(w) - 7) if seen[tuple(w[i:i + 8])] > 1 for k in range(8)}))


def test_rules_are_learned_from_labels(spark):
    clean = [(i, " ".join(prose(i, 60)), False) for i in range(150)]
    noisy = [(i, " ".join(w + "***" for w in prose(i, 60)), True) for i in range(200, 260)]
    stats = quality_rules.text_statistics(spark.createDataFrame(clean + noisy, "doc_id long, text string, bad boolean"))
    rules = quality_rules.learn_rules(stats, stats["doc_id"] % 3)
    caught = {r.bad: r["count"] for r in stats.where(quality_rules.matched_rule(rules).isNotNull()).groupBy("bad").count().collect()}
    assert caught.get(True, 0) >= 57 and caught.get(False, 0) == 0
    assert quality_rules.learn_rules(stats.where("NOT bad"), stats["doc_id"] % 3) == []


def test_language_on_held_out_texts(spark):
    words = {"en": "the and of with that this from were", "nl": "de het een van met dat deze werd", "fr": "le la les des avec que cette pour",
             "es": "el los las una con que esta para"}
    r = random.Random(5)
    rows = [(lang, " ".join(r.choice(w.split()) for _ in range(30))) for lang, w in words.items() for _ in range(60)]
    r.shuffle(rows)
    model = language_id.fit_language_model([t for _, t in rows[:160]], [lang for lang, _ in rows[:160]])
    odd = [("und", None), ("und", ""), ("und", "12 34 !")]
    table = spark.createDataFrame(rows[160:] + odd, "expected string, text string")
    got = table.select("expected", language_id.detect_language(table["text"], model).alias("found")).collect()
    assert sum(x.expected == x.found.lang for x in got) >= 0.97 * len(got)
    assert all(x.found.lang == "und" and x.found.score == 0 for x in got if x.expected == "und")
    assert all(0 <= x.found.score <= 1 for x in got)
    assert language_id.fit_language_model([], []) is None


def test_tokens_match_the_library(spark, docs, rows, none, tokenizer_path, monkeypatch):
    library = Tokenizer.from_file(tokenizer_path)
    expected = [(r[0], [*library.encode(r[1] or "", add_special_tokens=False).ids, 0]) for r in sorted(rows, key=lambda r: r[0])]
    sizes = [len((r[1] or "").encode()) for r in sorted(rows, key=lambda r: r[0])]
    counted = [(i, n, len(ids) - 1) for n, (i, ids) in zip(sizes, expected)]
    assert sorted(token_counts.token_counts(docs, tokenizer_path).collect()) == counted
    monkeypatch.setattr(token_counts, "COMMON_PIECES", 20)  # most pieces are then joined with a shuffle
    assert sorted(token_counts.token_counts(docs, tokenizer_path).collect()) == counted
    assert token_counts.token_counts(none, tokenizer_path).count() == 0
    path = fresh_dir(spark, "test-tokens")
    token_files.write_token_files(docs, path, tokenizer_path)
    start = 0
    for r, (i, ids) in zip(token_files.read_token_files(spark, path).orderBy("start").collect(), expected, strict=True):
        assert r == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    path = fresh_dir(spark, "test-tokens")
    token_files.write_token_files(none, path, tokenizer_path)
    assert token_files.read_token_files(spark, path).count() == 0


def test_segments_round_trip_and_notice_damage():
    r = np.random.default_rng(1)
    for n in (1, 2, 31, 33, 40_000, 70_001):
        ids = np.minimum(r.zipf(1.2, n), 50_256).astype("<u4")
        data = encode_segment(ids, np.array([5]), np.array([n]))
        back, doc_ids, lengths = decode_segment(data)
        assert (back == ids).all() and doc_ids.tolist() == [5] and lengths.tolist() == [n]
    damaged = bytearray(data)
    damaged[-1000] ^= 255
    with pytest.raises(ValueError):
        decode_segment(bytes(damaged))
    assert hashlib.sha256(data).digest() == hashlib.sha256(encode_segment(ids, np.array([5]), np.array([n]))).digest()


def test_identifiers_are_learned_from_addresses_without_digits(spark):
    """Made-up addresses and identifiers; the last text has one identifier right behind another."""
    names = ["ann", "bob", "cleo", "dan", "eve", "finn", "gus", "hal", "ida", "jon", "kim", "leo"]
    texts = [f"please write to {n}@example.com today" for n in names] + ["please write to AB-1234 today", "see 77 write to CD-5678 EF-9 to"]
    texts += [f"then 5 {n}@example.org" for n in names] + ["then 5 GH-42"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [x.value for x in r.id] for r in personal_data.find_personal_data(docs).collect() if r.id}
    assert got == {12: ["AB-1234"], 13: ["CD-5678"], 26: ["GH-42"]}
