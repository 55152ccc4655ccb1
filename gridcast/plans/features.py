"""Hourly series and feature jobs over the clean price table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.operators import features as feat
from gridcast.operators import series
from gridcast.plans.common import price_grid


def hourly_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete hourly price series per zone, gaps filled forward and flagged."""
    return price_grid(spark, data_dir)


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Danish holiday flag for every date of the price record."""
    return feat.holiday_calendar(price_grid(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.calendar_features(price_grid(spark, data_dir))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.lag_features(price_grid(spark, data_dir))


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.rolling_features(price_grid(spark, data_dir))


def trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.trend_features(price_grid(spark, data_dir))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready rows for every zone, hour and default horizon."""
    return feat.feature_matrix(price_grid(spark, data_dir))


def time_series_split(spark: SparkSession, data_dir: str, test_fraction: float = 0.15
                      ) -> DataFrame:
    return (series.time_series_split(price_grid(spark, data_dir), test_fraction)
            .select("PriceArea", "HourUTC", "PriceDKK", "row_index", "split"))


def last_n_hours(spark: SparkSession, data_dir: str, n: int = 720) -> DataFrame:
    return series.last_n_hours(price_grid(spark, data_dir), n)
