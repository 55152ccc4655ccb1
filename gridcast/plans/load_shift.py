"""Load-shift jobs: daily price and system energy, the shift and its impact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridcast.operators import load_shift as ls
from gridcast.operators import rollups
from gridcast.plans.common import clean_consumption, clean_prices


def daily_price_consumption(spark: SparkSession, data_dir: str, n_days: int | None = 60) -> DataFrame:
    """Each zone's last ``n_days`` daily prices and system energy (None: all), aligned by date."""
    price = rollups.daily_mean_price(clean_prices(spark, data_dir))
    system, _ = rollups.daily_system_consumption(clean_consumption(spark, data_dir), n_days)
    return ls.align_daily(price, system, n_days)


def load_shift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-by-day energy moved under the logistic response model."""
    return ls.shift_daily(daily_price_consumption(spark, data_dir), "logistic")


def load_shift_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-zone impact of the logistic load shift."""
    return ls.shift_impact(load_shift_daily(spark, data_dir))


def compare_shift_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-zone impact under the threshold, logistic and elasticity models."""
    days = daily_price_consumption(spark, data_dir)
    return ls.compare_scenarios(days, [ls.Scenario(model, model) for model in ls.MODELS]).drop("scenario")


def load_shift_sensitivity(spark: SparkSession, data_dir: str, scenarios: Sequence[ls.Scenario] = tuple(ls.SENSITIVITY)
                           ) -> DataFrame:
    """Per-zone impact over the whole record under several sets of assumptions."""
    return ls.compare_scenarios(daily_price_consumption(spark, data_dir, None), scenarios)
