"""Quantile boosting: the evaluation laws, forecast shape, scoring and round trip."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.operators import boosting, series
from gridcast.plans.common import price_grid


def test_missing_model_path_raises(spark, tmp_path):
    with pytest.raises(Exception):
        boosting.load(spark, str(tmp_path / "absent")).collect()


def test_grid_is_complete(spark, mid_dir):
    grid = price_grid(spark, mid_dir)
    spans = grid.groupBy("PriceArea").agg(
        F.count("*").alias("n"),
        (F.timestamp_diff("HOUR", F.min("HourUTC"), F.max("HourUTC")) + 1).alias("hours"))
    for row in spans.collect():
        assert row["n"] == row["hours"]


def test_trees_do_not_depend_on_how_hours_are_blocked():
    """Random hours in one block and in three give the same trees; the offset is the quantile."""
    random = np.random.default_rng(1)
    forest = boosting._Forest(boosting.BoostingParams(n_bins=8, min_leaf_rows=5), [0.1, 0.5, 0.9])
    bins, base = random.integers(0, 8, (4, 200)), random.normal(size=200)
    y = np.stack([base + bins[1] + random.normal(size=200), np.where(np.arange(200) < 180, base - bins[2] + random.normal(size=200), np.nan)])

    def grow(edges):
        blocks = [{"bins": bins[:, i:j].astype("<u2").tobytes(), "base": base[i:j].tobytes(), "y": y[:, i:j].tobytes()}
                  for i, j in zip(edges, edges[1:])]

        def together(measure, *args):
            return np.frombuffer(b"".join(measure(b, state, *args).tobytes() for b in blocks), measure(blocks[0], state, *args).dtype)

        state = np.zeros((6, 2))
        state = forest.set_leaves(together(forest.sample_leaves), state)
        state = boosting._with_new_tree(state, forest)
        for level in range(2):
            state = forest.split(together(forest.count_bins, [0, 1, 2], level), state, [0, 1, 2], level)
        return forest.set_leaves(together(forest.sample_leaves), state)

    whole = grow([0, 200])
    assert whole == pytest.approx(grow([0, 30, 31, 200]))
    assert whole[:, 0].tolist() == [200] * 3 + [180] * 3
    assert whole[:3, 1] == pytest.approx(np.quantile(y[0] - base, [0.1, 0.5, 0.9], method="inverted_cdf"), abs=1e-5)
    assert forest.trees(whole)[:, 0, 0].tolist() == [1] * 3 + [2] * 3   # the feature that each target depends on


def test_zones_get_no_more_tasks_than_there_are(spark):
    rows = spark.range(100).selectExpr("CAST(id % 3 AS string) AS PriceArea")
    assert series.spread_zones(rows).rdd.getNumPartitions() == 3
