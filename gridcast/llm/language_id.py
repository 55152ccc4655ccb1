"""Language identification in two steps: language family, then the language within it.

Texts become counts of hashed letter trigrams. Languages whose mean counts are
alike form a family; one linear support vector machine per family tells it from
the rest, and one per pair of languages settles the choice inside a family.
The models are fitted on a bounded sample and applied to whole texts in the
executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.documents import read_documents

FEATURES = 1 << 12
TRAINING_DOCUMENTS = 1000  # per language, on average: the bound of the training sample
UNDETERMINED = "und"
HELD_OUT_FOLDS = 5
_CHUNK = 1 << 19
_BATCH = 64

# Letters keep their byte, capitals in lower case; all other ASCII is a gap.
_FOLD = np.array([b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)], np.uint32)


def trigram_counts(texts: list[str]) -> np.ndarray:
    """One row per text: square roots of its hashed trigram counts, scaled to length 1."""
    data = [b"  " + t.encode("utf-8", "replace") for t in texts]
    lengths = np.array([len(d) for d in data])
    codes = _FOLD[np.frombuffer(b"".join([*data, b"  "]), np.uint8)]
    grams = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
    grams = ((grams ^ (grams >> np.uint32(15))) * np.uint32(0x27D4EB2F)) >> np.uint32(20)
    row = np.repeat(np.arange(len(texts)) * FEATURES, lengths)
    x = np.sqrt(np.bincount(row + grams, minlength=len(texts) * FEATURES).reshape(len(texts), FEATURES))
    return (x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def fit_svm(x: np.ndarray, positive: np.ndarray, negative: np.ndarray, steps: int = 150, penalty: float = 1e-4) -> np.ndarray:
    """Weights of a linear SVM with squared hinge loss, both classes weighing the same; other rows don't count."""
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = (positive * 0.5 / max(positive.sum(), 1) + negative * 0.5 / max(negative.sum(), 1)).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    rate = 1 / (4.0 + penalty)  # rows have length sqrt(2), so the gradient changes by 4 at most
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (penalty * ahead - 2 * (x.T @ (share * y * slack)))
        ahead, w = new + step / (step + 3) * (new - w), new
    return w


@dataclass
class LanguageModel:
    languages: list[str]
    family: np.ndarray              # of each language
    family_weights: np.ndarray      # one row per family
    pairs: list[tuple[int, int]]    # languages of one family, positive side first
    pair_weights: np.ndarray

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Index of the language and a score from 0 to 1 for each text."""
        x = np.hstack([trigram_counts(texts), np.ones((len(texts), 1), np.float32)])
        families = x @ self.family_weights.T
        chosen = families.argmax(axis=1)
        gap = np.full(len(texts), 4.0)
        if families.shape[1] > 1:
            ranked = np.sort(families, axis=1)
            gap = ranked[:, -1] - ranked[:, -2]
        votes = np.where(self.family[None, :] == chosen[:, None], 0.0, -np.inf)
        closest = np.full((len(texts), len(self.languages)), 4.0)
        for (a, b), weights in zip(self.pairs, self.pair_weights):
            margin = x @ weights
            votes[:, a] += (margin > 0) + np.tanh(margin) / 10
            votes[:, b] += (margin <= 0) - np.tanh(margin) / 10
            closest[:, a] = np.minimum(closest[:, a], 2 * margin)
            closest[:, b] = np.minimum(closest[:, b], -2 * margin)
        best = votes.argmax(axis=1)
        margin = np.minimum(gap, closest[np.arange(len(texts)), best])
        return best, 1 / (1 + np.exp(-2 * margin))


def fit_language_model(texts: list[str], labels: list[str]) -> LanguageModel | None:
    """Fit families and machines on labelled texts; None without any."""
    languages = sorted(set(labels))
    if not languages:
        return None
    x = np.ones((len(texts), FEATURES + 1), np.float32)  # the last column gives the bias
    for i in range(0, len(texts), _BATCH):
        x[i:i + _BATCH, :FEATURES] = trigram_counts(texts[i:i + _BATCH])
    y = np.array([languages.index(lang) for lang in labels])
    centres = np.array([(y == k).astype(np.float32) @ x for k in range(len(languages))])[:, :FEATURES]
    family = np.arange(len(languages))
    alike = sorted(combinations(range(len(languages)), 2), key=lambda p: -(centres[p[0]] @ centres[p[1]]
                   / np.linalg.norm(centres[p[0]]) / np.linalg.norm(centres[p[1]])))
    for a, b in alike:  # join the most alike until there are about sqrt(n) families
        if len(set(family)) <= round(len(languages) ** 0.5):
            break
        family[family == family[b]] = family[a]
    family = np.unique(family, return_inverse=True)[1]
    pairs = [(a, b) for a, b in combinations(range(len(languages)), 2) if family[a] == family[b]]
    return LanguageModel(
        languages, family, np.array([fit_svm(x, family[y] == f, family[y] != f) for f in range(family.max() + 1)]), pairs,
        np.array([fit_svm(x, y == a, y == b) for a, b in pairs]))


def training_sample(docs: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> tuple[list[str], list[str]]:
    """Whole texts and languages of about ``per_language`` labelled documents each, the same on every run."""
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").where(F.col("text").rlike(r"\p{L}"))
    counts = {r.lang: r["count"] for r in docs.where("lang IS NOT NULL").groupBy("lang").count().collect()}
    if not counts:
        return [], []
    share = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, per_language / n))])
    drawn = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("sample")), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000
    rows = labelled.where(drawn).select("text", "lang").collect()
    return [r.text for r in rows], [r.lang for r in rows]


def detect_language(text: Column, model: LanguageModel | None) -> Column:
    """Struct of ``lang`` and ``score``; ``und`` with score 0 if the text is null or has no letter."""
    @F.pandas_udf("lang string, score double")
    def detect(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            best, score, chunk, size = [], [], [], 0
            for i, text in enumerate(texts):
                chunk.append(text or "")
                size += len(chunk[-1])
                if size > _CHUNK or len(chunk) == _BATCH or i == len(texts) - 1:
                    b, s = model.predict(chunk)
                    best.append(b)
                    score.append(s)
                    chunk, size = [], 0
            if best:
                yield pd.DataFrame({"lang": np.array(model.languages, object)[np.concatenate(best)],
                                    "score": np.concatenate(score).astype(float)})
            else:
                yield pd.DataFrame({"lang": pd.Series(dtype=object), "score": pd.Series(dtype=float)})

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown
    # Spark would move a filter on the result below the other columns and detect every text twice.
    detect = detect.asNondeterministic()
    return F.when(text.rlike(r"\p{L}"), detect(text)).otherwise(unknown)


def held_out() -> Column:
    """One document in five, by its ``doc_id``, is never learned from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(HELD_OUT_FOLDS)) == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those that are not held out."""
    docs = read_documents(spark, data_dir)
    model = fit_language_model(*training_sample(docs.where(~held_out())))
    return (docs.select("doc_id", held_out().alias("held_out"), detect_language(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
