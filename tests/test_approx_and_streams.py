"""Rank-error laws of the sketch percentiles, and restart laws of the streams."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from gridcast.plans import dashboard
from gridcast.plans.common import price_grid


def _check_ranks(values, n, estimates, probs):
    ordered = sorted(values)
    for p, est in zip(probs, estimates):
        target = math.ceil(p * n)
        ranks = [i + 1 for i, v in enumerate(ordered) if v == est]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_price_percentiles_within_rank_error(spark, small_dir):
    approx = dashboard.approx_price_percentiles(spark, small_dir).collect()
    grid = price_grid(spark, small_dir).where(~F.col("filled")).withColumn(
        "month", F.trunc(F.col("HourDK").cast("date"), "month"))
    probs = [0.1, 0.3, 0.5, 0.7, 0.9]
    for row in approx:
        values = [r["PriceDKK"] for r in grid.where(
            (F.col("PriceArea") == row["PriceArea"]) & (F.col("month") == row["month"])).collect()]
        assert len(values) == row["n"]
        estimates = [row["p10"], row["p30"], row["p50"], row["p70"], row["p90"]]
        assert estimates == sorted(estimates)
        _check_ranks(values, row["n"], estimates, probs)
