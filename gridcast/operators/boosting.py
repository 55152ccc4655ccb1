"""Quantile gradient boosting as an iterative distributed job.

Every model (one per zone, horizon and quantile) is trained at the same
time, so the number of Spark jobs grows with rounds x depth and not with the
number of series. Features are binned once per zone with approximate quantile
cut points and packed into blocks of hours, which are stored once and never
rewritten: the state of the training is the trees grown so far. Per round:

1. Trees grow level by level. Every block counts its rows per model, node,
   feature and bin, above and below the current prediction, which gives the
   gradient sums of the pinball loss (``q`` above, ``q - 1`` below). The counts
   of a zone's blocks are added up, and every node takes the threshold with the
   best least-squares gain.
2. A leaf takes the ``q``-quantile of the residuals of its rows, scaled by the
   learning rate. Blocks send a bounded number of evenly spaced residuals per
   leaf, so what is shuffled does not depend on the number of rows.

Training starts from a reference feature (the trailing 24-hour mean) plus the
``q``-quantile of the target's offset from it.

Scoring brings the hours of a zone together with its models, bins every hour
once and walks each tree for all hours at a time. Trees are stored as arrays
(split feature, split bin and leaf values in heap order).
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridcast.operators.dedup import bounded_broadcast
from gridcast.operators.features import FEATURE_COLUMNS, HORIZONS
from gridcast.session import checkpoint_dir

QUANTILES = [0.1, 0.5, 0.9]
MODEL_KEYS = ["PriceArea", "horizon_h", "quantile"]
BASE_FEATURE = "rolling_mean_24h"
BLOCK_HOURS = 10_000
LEAF_POINTS = 256       # residuals that a block sends per leaf at most
STATE = "PriceArea string, state binary"


@dataclass(frozen=True)
class BoostingParams:
    """Training settings. ``feature_fraction`` of the features is offered to
    each tree (a fixed, seeded choice per round), as in column subsampling."""

    rounds: int = 6
    depth: int = 2
    learning_rate: float = 0.5
    n_bins: int = 32
    min_leaf_rows: int = 20
    feature_fraction: float = 0.35
    sketch_accuracy: int = 2000
    seed: int = 7


def _round_features(params: BoostingParams, round_no: int, n_features: int) -> list[int]:
    """The feature indices offered to the tree of ``round_no`` (deterministic).

    Features are shuffled once and dealt in turn, so every one is offered before
    any comes up again.
    """
    k = max(1, round(params.feature_fraction * n_features))
    deck = sorted(range(n_features), key=lambda i: hashlib.sha256(f"{params.seed}:{i}".encode()).hexdigest())
    return sorted(deck[(round_no * k + j) % n_features] for j in range(k))


def feature_cuts(rows: DataFrame, params: BoostingParams,
                 features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Per zone, sorted distinct cut points of every feature (approximate quantiles)."""
    probs = [i / params.n_bins for i in range(1, params.n_bins)]
    sketches = [F.percentile_approx(f, probs, params.sketch_accuracy).alias(f"_c{i}")
                for i, f in enumerate(features)]
    return (rows.groupBy("PriceArea").agg(*sketches)
            .select("PriceArea", F.array(*[F.array_distinct(F.array_sort(F.coalesce(
                F.col(f"_c{i}"), F.array().cast("array<double>")))) for i in range(len(features))])
                .alias("cuts")))


def bin_features(hours: pa.Table, cuts: Sequence[Sequence[float]], features: Sequence[str] = FEATURE_COLUMNS) -> np.ndarray:
    """Per feature and hour, the number of cut points below the value (bins keep the order of the values)."""
    return np.stack([np.searchsorted(np.array(c, float), hours[f].to_numpy().astype(float))
                     for f, c in zip(features, cuts)]).astype("<u2")


def _pack(hours: pa.Table, cuts: pa.Table) -> pa.Table:
    """The hours of a zone in blocks: bins (feature x hour), base and targets (horizon x hour)."""
    blocks = []
    for start in range(0, len(hours) if len(cuts) else 0, BLOCK_HOURS):
        block = hours.slice(start, BLOCK_HOURS).combine_chunks()
        y = block["y"].chunk(0).flatten().to_numpy(zero_copy_only=False).reshape(len(block), -1)
        blocks.append((block["PriceArea"][0].as_py(), bin_features(block, cuts["cuts"][0].as_py()).tobytes(),
                       block[BASE_FEATURE].to_numpy().astype("<f8").tobytes(), y.T.astype("<f8").tobytes()))
    columns = zip(*blocks) if blocks else [[]] * 4
    return pa.table([pa.array(c, t) for c, t in zip(columns, [pa.string(), *[pa.binary()] * 3])], ["PriceArea", "bins", "base", "y"])


@dataclass(frozen=True)
class _Forest:
    """The models of one zone as an array: a row per horizon and quantile with its
    number of rows, its offset and its trees (features, bins and leaves in heap order)."""

    params: BoostingParams
    quantiles: Sequence[float]

    @property
    def inner(self) -> int:
        return 2 ** self.params.depth - 1

    def trees(self, state: np.ndarray) -> np.ndarray:
        return state[:, 2:].reshape(len(state), -1, 3 * self.inner + 1)

    def node(self, tree: np.ndarray, bins: np.ndarray, levels: int) -> np.ndarray:
        """Heap position of every column of ``bins`` after some levels of a tree."""
        at, hours = np.zeros(bins.shape[1], int), np.arange(bins.shape[1])
        feature, cut = tree[:self.inner].astype(int), tree[self.inner:2 * self.inner]
        for _ in range(levels):
            at = 2 * at + 1 + ((feature[at] >= 0) & (bins[feature[at], hours] > cut[at]))
        return at

    def residuals(self, block: dict, state: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per model: its row in the state, the bins of its hours and their residuals.

        The leaves of a tree that is still growing are zero.
        """
        base = np.frombuffer(block["base"], "<f8")
        bins = np.frombuffer(block["bins"], "<u2").reshape(-1, len(base))
        for h, y in enumerate(np.frombuffer(block["y"], "<f8").reshape(-1, len(base))):
            known = ~np.isnan(y)
            mine, off = bins[:, known], (y - base)[known]
            for m in range(h * len(self.quantiles), (h + 1) * len(self.quantiles)):
                left = off - state[m, 1]
                for tree in self.trees(state)[m]:
                    if tree[2 * self.inner:].any():
                        left = left - tree[2 * self.inner:][self.node(tree, mine, self.params.depth) - self.inner]
                yield m, mine, left

    def count_bins(self, block: dict, state: np.ndarray, offered: list[int], level: int) -> np.ndarray:
        """Rows per model, feature, node, side of the prediction (below, above) and bin."""
        shape = 2 ** level, 2, self.params.n_bins
        out = np.zeros((len(state), len(offered), *shape), "<i4")
        for m, bins, left in self.residuals(block, state):
            node = self.node(self.trees(state)[m, -1], bins, level) - (2 ** level - 1)
            cell = (2 * node + (left > 0)) * self.params.n_bins
            for i, f in enumerate(offered):
                out[m, i] = np.bincount(cell + bins[f], minlength=out[m, i].size).reshape(shape)
        return out

    def split(self, counts: np.ndarray, state: np.ndarray, offered: list[int], level: int) -> np.ndarray:
        """Give every node of a level its best split by least-squares gain on the gradient."""
        counts = counts.reshape(-1, len(state), len(offered), 2 ** level, 2, self.params.n_bins).sum(axis=0)
        q = np.tile(self.quantiles, len(state) // len(self.quantiles))[:, None, None, None]
        rows, gradient = counts.sum(axis=3), q * counts[:, :, :, 1] + (q - 1) * counts[:, :, :, 0]
        n, s = rows.cumsum(axis=-1), gradient.cumsum(axis=-1)
        n_right, s_right = n[..., -1:] - n, s[..., -1:] - s
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = s * s / n + s_right * s_right / n_right - s[..., -1:] ** 2 / n[..., -1:]
        least = self.params.min_leaf_rows
        gain[(rows == 0) | (n < least) | (n_right < least)] = 0
        gain = np.moveaxis(gain, 2, 1).reshape(len(state), 2 ** level, -1)[..., ::-1]  # ties go to the last
        best = gain.shape[-1] - 1 - gain.argmax(axis=-1)
        found, at = gain.max(axis=-1) > 1e-12, 2 ** level - 1
        tree = self.trees(state)[:, -1]
        tree[:, at:at + 2 ** level] = np.where(found, np.array(offered)[best // self.params.n_bins], -1)
        tree[:, self.inner + at:self.inner + at + 2 ** level] = np.where(found, best % self.params.n_bins, 0)
        state[:, -tree.shape[1]:] = tree
        return state

    def sample_leaves(self, block: dict, state: np.ndarray) -> np.ndarray:
        """Per model and leaf, the number of residuals and evenly spaced ones in order."""
        grown = state.shape[1] > 2
        out = np.full((len(state), self.inner + 1 if grown else 1, 1 + LEAF_POINTS), np.nan, "<f4")
        for m, bins, left in self.residuals(block, state):
            leaf = self.node(self.trees(state)[m, -1], bins, self.params.depth) - self.inner if grown else np.zeros(len(left), int)
            for k in range(out.shape[1]):
                own = np.sort(left[leaf == k])
                points = min(len(own), LEAF_POINTS)
                out[m, k, 0] = len(own)
                out[m, k, 1:1 + points] = own[((np.arange(points) + 0.5) * len(own) / max(points, 1)).astype(int)]
        return out

    def set_leaves(self, samples: np.ndarray, state: np.ndarray) -> np.ndarray:
        """Give every leaf, or at first the offset, the quantile of its residuals."""
        grown = state.shape[1] > 2
        samples = samples.reshape(-1, len(state), self.inner + 1 if grown else 1, 1 + LEAF_POINTS).astype(float)
        number, values = samples[..., :1], samples[..., 1:]
        weight = np.where(np.isnan(values), 0, number / np.clip(number, 1, LEAF_POINTS))
        values, weight = (np.moveaxis(x, 0, 2).reshape(*x.shape[1:3], -1) for x in (values, weight))
        order = values.argsort(axis=-1)
        reached = np.take_along_axis(weight, order, -1).cumsum(axis=-1)
        q = np.tile(self.quantiles, len(state) // len(self.quantiles))[:, None, None]
        place = (reached >= q * reached[..., -1:] - 1e-6).argmax(axis=-1)[..., None]
        value = np.nan_to_num(np.take_along_axis(np.take_along_axis(values, order, -1), place, -1)[..., 0])
        if grown:
            state[:, -value.shape[1]:] = self.params.learning_rate * value
        else:
            state[:, 0], state[:, 1] = reached[:, 0, -1].round(), value[:, 0]
        return state


def _step(blocks: DataFrame, states: DataFrame, n_models: int, measure: Callable, decide: Callable) -> DataFrame:
    """Measure every block against its zone's trees, then let each zone decide on its blocks' figures."""
    def unpack(state: bytes) -> np.ndarray:
        return np.frombuffer(state, "<f8").reshape(n_models, -1).copy()

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                figures = measure(block, unpack(block["state"]))
                yield pa.RecordBatch.from_pydict({
                    "PriceArea": [block["PriceArea"]], "state": pa.array([block["state"]], pa.binary()),
                    "kind": [figures.dtype.str], "figures": pa.array([figures.tobytes()], pa.binary())})

    def decided(group: pa.Table) -> pa.Table:
        figures = np.frombuffer(b"".join(group["figures"].to_pylist()), group["kind"][0].as_py())
        state = decide(figures, unpack(group["state"][0].as_py()))
        return pa.table({"PriceArea": group["PriceArea"][:1], "state": pa.array([state.tobytes()], pa.binary())})

    return (blocks.join(bounded_broadcast(states, 10_000), "PriceArea")
            .mapInArrow(measured, f"{STATE}, kind string, figures binary")
            .groupBy("PriceArea").applyInArrow(decided, STATE).checkpoint())


def train(rows: DataFrame, params: BoostingParams = BoostingParams(),
          quantiles: Sequence[float] = QUANTILES, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Fit one boosted quantile model per (PriceArea, horizon_h, quantile).

    ``rows`` holds ``PriceArea``, the feature columns and ``targets``, the price at
    each of the ``horizons`` (see ``feature_rows``). Returns the model table: one row
    per model with its cut points, base offset and trees.
    """
    checkpoint_dir(rows.sparkSession)
    cuts = feature_cuts(rows, params).checkpoint()
    target = F.transform("targets", lambda t: F.coalesce(t["y"], F.lit(float("nan"))))
    blocks = (rows.select("PriceArea", *FEATURE_COLUMNS, target.alias("y")).groupBy("PriceArea")
              .cogroup(cuts.groupBy("PriceArea"))
              .applyInArrow(_pack, "PriceArea string, bins binary, base binary, y binary").checkpoint())
    forest, n_models = _Forest(params, quantiles), len(horizons) * len(quantiles)
    empty = np.zeros((n_models, 2)).tobytes()
    states = _step(blocks, cuts.select("PriceArea", F.lit(empty).alias("state")), n_models,
                   forest.sample_leaves, forest.set_leaves)
    for round_no in range(params.rounds):
        offered = _round_features(params, round_no, len(FEATURE_COLUMNS))
        for level in range(params.depth):
            def measure(block, state, level=level, offered=offered):
                return forest.count_bins(block, _with_new_tree(state, forest) if level == 0 else state, offered, level)

            def decide(figures, state, level=level, offered=offered):
                return forest.split(figures, _with_new_tree(state, forest) if level == 0 else state, offered, level)

            states = _step(blocks, states, n_models, measure, decide)
        states = _step(blocks, states, n_models, forest.sample_leaves, forest.set_leaves)
    return _model_table(states, cuts, forest, horizons)


def _with_new_tree(state: np.ndarray, forest: _Forest) -> np.ndarray:
    tree = np.repeat([-1.0, 0.0, 0.0], [forest.inner, forest.inner, forest.inner + 1])
    return np.hstack([state, np.tile(tree, (len(state), 1))])


def _model_table(states: DataFrame, cuts: DataFrame, forest: _Forest, horizons: Sequence[int]) -> DataFrame:
    """A row per model that had rows to learn from."""
    keys = [(int(h), float(q)) for h in horizons for q in forest.quantiles]
    inner = forest.inner
    schema = pa.schema([("PriceArea", pa.string()), ("horizon_h", pa.int32()), ("quantile", pa.float64()),
                        ("n_train", pa.int64()), ("base_offset", pa.float64()), ("trees", pa.list_(pa.struct(
                            [("feature", pa.list_(pa.int32())), ("bin", pa.list_(pa.int32())), ("leaf", pa.list_(pa.float64()))])))])

    def models(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for zone in batch.to_pylist():
                state = np.frombuffer(zone["state"], "<f8").reshape(len(keys), -1)
                yield pa.RecordBatch.from_pylist([{
                    "PriceArea": zone["PriceArea"], "horizon_h": h, "quantile": q, "n_train": int(row[0]), "base_offset": row[1],
                    "trees": [{"feature": t[:inner].astype(int).tolist(), "bin": t[inner:2 * inner].astype(int).tolist(),
                               "leaf": t[2 * inner:].tolist()} for t in trees]}
                    for (h, q), row, trees in zip(keys, state, forest.trees(state)) if row[0]], schema)

    trees = "array<struct<feature: array<int>, bin: array<int>, leaf: array<double>>>"
    table = states.mapInArrow(models, f"PriceArea string, horizon_h int, quantile double, n_train long, base_offset double, trees {trees}")
    return (table.join(cuts, "PriceArea")
            .select(*MODEL_KEYS, "n_train", F.lit(BASE_FEATURE).alias("base_feature"),
                    "base_offset", F.lit(forest.params.depth).alias("depth"), "cuts", "trees"))


def quantile_column(quantile: float) -> str:
    return f"q{round(quantile * 100):02d}"


def _predicted(bins: np.ndarray, base: np.ndarray, model: dict) -> np.ndarray:
    """The prediction of one model for every column of ``bins``."""
    value = base + model["base_offset"]
    for tree in model["trees"]:
        feature, cut, leaf = (np.array(tree[k]) for k in ("feature", "bin", "leaf"))
        at, hours = np.zeros(len(base), int), np.arange(len(base))
        while at[0] < len(feature):
            at = 2 * at + 1 + ((feature[at] >= 0) & (bins[feature[at], hours] > cut[at]))
        value = value + leaf[at - len(feature)]
    return value


def predict(rows: DataFrame, models: DataFrame, by_horizon: bool = True, quantiles: Sequence[float] = QUANTILES) -> DataFrame:
    """Raw predictions: a row per row and horizon with a column per quantile (``q10``, ...).

    ``rows`` hold ``PriceArea``, the feature columns and, with ``by_horizon``,
    ``targets`` (each of them meets its own horizon's models and gives a row with
    ``horizon_h`` and ``y``); without it every row meets every horizon's models.
    """
    carry = [c for c in rows.columns if c not in (*FEATURE_COLUMNS, "targets")]
    schema = StructType([rows.schema[c] for c in carry]).add("horizon_h", "integer")
    if by_horizon:
        schema = schema.add("y", "double")
    for q in quantiles:
        schema = schema.add(quantile_column(q), "double")

    def score(hours: pa.Table, zone: pa.Table) -> pa.Table:
        found: dict[int, dict[float, np.ndarray]] = {}
        if len(hours) and len(zone):
            bins, base = bin_features(hours, zone["cuts"][0].as_py()), hours[BASE_FEATURE].to_numpy()
            for model in zone["models"][0].as_py():
                found.setdefault(model["horizon_h"], {})[model["quantile"]] = _predicted(bins, base, model)
        if by_horizon:
            targets = hours["targets"].combine_chunks()
            row = pc.list_parent_indices(targets).to_numpy(zero_copy_only=False)
            horizon, y = (c.to_numpy(zero_copy_only=False) for c in pc.list_flatten(targets).flatten())
        parts = []
        for h, values in (found or {0: {}}).items():
            at = np.arange(len(hours) if values else 0)
            own = {}
            if by_horizon:
                meets = np.flatnonzero((horizon == h) & ~np.isnan(y)) if values else at
                at, own = row[meets], {"y": pa.array(y[meets], pa.float64())}
            own = {"horizon_h": pa.array(np.full(len(at), h, np.int32))} | own | {
                quantile_column(q): pa.array(values[q][at]) if q in values else pa.nulls(len(at), pa.float64()) for q in quantiles}
            part = hours.select(carry).take(pa.array(at, pa.int64()))
            for name, column in own.items():
                part = part.append_column(name, column)
            parts.append(part)
        return pa.concat_tables(parts)

    # All models of a zone share its cut points.
    zones = models.groupBy("PriceArea").agg(
        F.first("cuts").alias("cuts"), F.collect_list(F.struct("horizon_h", "quantile", "base_offset", "trees")).alias("models"))
    return rows.groupBy("PriceArea").cogroup(zones.groupBy("PriceArea")).applyInArrow(score, schema)


def quantile_table(predictions: DataFrame, keys: Sequence[str], floor: float | None = 0.0,
                   sort: bool = True) -> DataFrame:
    """``keys`` with ``q10``, ``q50``, ``q90``, floored and sorted."""
    names = [quantile_column(q) for q in QUANTILES]
    wide = predictions.select(*keys, *names)
    if floor is not None:
        wide = wide.withColumns({n: F.when(F.col(n).isNotNull(), F.greatest(F.col(n), F.lit(floor)))
                                 for n in names})
    if sort:
        ordered = F.array_sort(F.array(*[F.col(n) for n in names]))
        wide = wide.withColumn("_o", ordered).withColumns(
            {n: F.col("_o")[i] for i, n in enumerate(names)}).drop("_o")
    return wide


def save(models: DataFrame, path: str) -> None:
    """Write the model table as Parquet, replacing an earlier model set."""
    models.write.mode("overwrite").parquet(path)


def load(spark, path: str) -> DataFrame:
    """Read a saved model table; a missing path raises."""
    return spark.read.parquet(path)
