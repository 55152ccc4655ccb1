"""Periodic runs: stretches of a text that repeat the same words over and over.

A run of period ``q`` has at least four periods, so each of its words occurs at
least four times in it. Words rarer than that within their segment can't belong
to a run: they split the segment, which makes other words rare, until nothing
changes. Most texts are gone by then. The segments left are scanned lag by lag.

A run of lag ``q`` holds equal words at distance ``q`` for three lags on end, so
it is enough to look at every ``q``-th word. All lags together then cost about
as much as sorting the words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.shingles import CHUNK_BYTES, mix

PERIODS = 4         # a run repeats its period at least so often
LEAST_WORDS = 6     # and has at least so many words
SCAN_ELEMENTS = 1 << 20


def _stretches(at: np.ndarray, segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the stretches of neighbouring places within a segment, without those too short for a run."""
    starts = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(segment) != 0)]))[:len(at)]
    lengths = np.diff(np.append(starts, len(at)))
    long = lengths >= LEAST_WORDS
    return at[starts[long]], lengths[long]


def frequent_segments(words: np.ndarray, text: np.ndarray) -> list[tuple[int, int]]:
    """Stretches ``(start, length)`` that may hold runs, given the number and the text of every word."""
    at, segment, found = np.arange(len(words)), text, []
    while len(at):
        _, inverse, counts = np.unique(segment * (words.max() + 1) + words[at], return_inverse=True, return_counts=True)
        rare = counts[inverse] < PERIODS
        stable = np.bincount(segment, rare)[segment] == 0
        if rare.sum() * 256 < len(at):  # scanning is exact for any segment, and now cheaper than more rounds
            stable = ~rare
        found += zip(*(x.tolist() for x in _stretches(at[stable], segment[stable])))
        split = ~rare & ~stable
        starts, lengths = _stretches(at[split], segment[split])
        segment = np.repeat(np.arange(len(starts)), lengths)
        at = np.arange(len(segment)) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return found


def _equal_until(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """First place from ``at`` on, walking by ``step``, whose word differs from the one ``lag`` words later."""
    size = 64
    while True:
        stop = min(at + size, len(words) - lag) if step > 0 else max(at - size, -1)
        low, high = (at, stop) if step > 0 else (stop + 1, at + 1)
        differs = (words[low:high] != words[low + lag:high + lag])[::step]
        if differs.any():
            return at + step * int(differs.argmax())
        if stop in (len(words) - lag, -1):
            return stop
        at, size = stop, size * 2


def scan_lags(segments: list[np.ndarray]) -> list[tuple[int, int, int, int]]:
    """All runs ``(segment, start, length, period)`` of the segments, each with its smallest period."""
    order = sorted(range(len(segments)), key=lambda i: -len(segments[i]))
    lengths = np.array([len(segments[i]) for i in order])
    firsts = np.cumsum(lengths + 1) - lengths - 1
    # A number of its own after each segment keeps runs inside.
    words = np.concatenate([part for n, i in enumerate(order) for part in (segments[i], [-1 - n])]).astype(np.int64)
    covered = np.zeros(len(words), np.int64)    # where the furthest run that holds the word ends
    window, width, runs = words.view(np.uint64), 1, []  # hashes of ``width`` words from each place on
    while lengths[0] >= PERIODS * width:
        # Lags from ``width`` to twice that, over the segments with room for four of them.
        size = int((lengths + 1)[lengths >= PERIODS * width].sum())
        turns = np.arange(-(-size // width))
        for lags in np.array_split(np.arange(width, 2 * width), -(-width * len(turns) // SCAN_ELEMENTS)):
            at = np.outer(lags, turns).ravel()
            lag = np.repeat(lags, len(turns))
            for near, far, hashes in ((2, 3, words), (0, 1, window), (1, 2, window)):
                inside = at + far * lag < min(size, len(hashes))
                at, lag = at[inside], lag[inside]
                equal = hashes[at + near * lag] == hashes[at + far * lag]
                at, lag = at[equal], lag[equal]
            new = covered[at] <= at + 3 * lag
            for i, q in zip(at[new].tolist(), lag[new].tolist()):
                if covered[i] > i + 3 * q:  # inside a run already found, of this lag or a part of it
                    continue
                start, end = _equal_until(words, i, q, -1) + 1, _equal_until(words, i, q, 1) + q
                if end - start >= max(LEAST_WORDS, PERIODS * q) and covered[start] < end:
                    n = int(np.searchsorted(firsts, start, "right")) - 1
                    runs.append((order[n], start - int(firsts[n]), end - start, q))
                    covered[start:end] = np.maximum(covered[start:end], end)
        window = mix(window[:-width] * np.uint64(0x9E3779B97F4A7C15) + mix(window[width:]))
        width *= 2
    return runs


def text_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs ``(start, length, period)`` of each text, given its words, by start, then period."""
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    sizes = [len(t) for t in texts]
    words = np.fromiter((numbers[w] for t in texts for w in t), np.int64, sum(sizes))
    text = np.repeat(np.arange(len(texts)), sizes)
    segments = frequent_segments(words, text) if len(words) else []
    if segments:
        firsts = np.cumsum(sizes) - sizes
        for i, start, length, period in scan_lags([words[s:s + n] for s, n in segments]):
            start += segments[i][0]
            runs[text[start]].append((start - int(firsts[text[start]]), length, period))
    return [sorted(r, key=lambda run: (run[0], run[2])) for r in runs]


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces, each run cut down to its first period."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in every text, and the text without the repeats.

    Words are what ASCII white space separates. A run is a stretch of words with
    smallest period ``q``, at least four periods and six words long, that no
    neighbouring word extends. Returns a row per row of ``docs``: ``doc_id``,
    ``runs`` (start, length and period in words, ordered by start, then period)
    and ``collapsed`` (the text with single spaces, where each run keeps only its
    first period). Runs may overlap. A null or blank text has no runs and
    collapses to an empty one; repeated rows and rows without ``doc_id`` stay.
    Other columns are ignored.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, size, done = [], 0, 0
            for i, text in enumerate(batch.column(1)):
                text = (text.as_py() or "").encode()
                texts.append(text.split())
                size += len(text)
                if size < CHUNK_BYTES and i < batch.num_rows - 1:
                    continue
                runs = text_runs(texts)
                flat = [pa.array([run[k] for own in runs for run in own], pa.int64()) for k in range(3)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(texts)),
                     pa.ListArray.from_arrays(np.cumsum([0, *map(len, runs)]).astype(np.int32),
                                              pa.StructArray.from_arrays(flat, ["start", "length", "period"])),
                     pa.array(list(map(without_repeats, texts, runs)), pa.binary()).cast(pa.string())],
                    ["doc_id", "runs", "collapsed"])
                texts, size, done = [], 0, i + 1

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(find, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and checksums of all runs and of the text without repeats.

    Of equally long runs the first counts, then the one with the smaller period.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"], r["length"])))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]),
                                                                 F.lit("\n"))), "")
    return (periodic_runs(docs).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
                    F.col("longest.length").alias("length"), F.col("longest.period").alias("period"),
                    F.expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
