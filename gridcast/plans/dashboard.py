"""Dashboard jobs: daily rollups, the latest day, trends, the outlook and advice."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from gridcast.operators import outlook as ol
from gridcast.operators import rollups
from gridcast.plans.common import (clean_consumption, clean_prices, clean_supply, daily_inputs,
                                   output_path, price_grid, write_table)
from gridcast.sources.tables import read_table

log = logging.getLogger(__name__)


def daily_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean DKK price per zone."""
    return rollups.daily_mean_price(clean_prices(spark, data_dir))


def latest_day_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly price profile of each zone's latest day."""
    return rollups.latest_day_hourly(clean_prices(spark, data_dir))


def latest_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, min, max and newest price of each zone's latest day."""
    return rollups.latest_day_stats(clean_prices(spark, data_dir))


def current_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest known price per zone."""
    return rollups.current_price(clean_prices(spark, data_dir))


def daily_supply_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily solar, onshore and offshore wind means per zone with their total."""
    return rollups.daily_supply_pivot(clean_supply(spark, data_dir))


def daily_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily total and mean consumption per zone."""
    return rollups.daily_consumption(clean_consumption(spark, data_dir))


def daily_system_consumption(spark: SparkSession, data_dir: str, n_days: int = 60,
                             output_dir: str | None = None) -> DataFrame:
    """Last ``n_days`` daily system totals per zone; zones with too few days are
    written to ``daily_system_consumption_errors`` and logged as errors."""
    rows, errors = rollups.daily_system_consumption(clean_consumption(spark, data_dir), n_days)
    written = write_table(errors, output_path(spark, data_dir, "daily_system_consumption_errors", output_dir))
    for row in written.select("error").collect():
        log.error("daily_system_consumption: %s", row["error"])
    return rows


def consumption_cost_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each grid company's consumption cost per month at hourly day-ahead prices."""
    return rollups.consumption_cost_by_company(clean_consumption(spark, data_dir), price_grid(spark, data_dir))


def consumption_by_company_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily consumption per grid company with its peak hour."""
    return rollups.consumption_by_company_daily(clean_consumption(spark, data_dir))


def daily_market_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily price, supply and consumption per zone over the whole record."""
    return rollups.daily_market_table(*daily_inputs(spark, data_dir))


def recent_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short-term price, renewable and consumption trends per zone."""
    return ol.recent_trend(*daily_inputs(spark, data_dir))


def _outlook(spark: SparkSession, data_dir: str, horizon_days: int = 5) -> DataFrame:
    price, supply, cons = daily_inputs(spark, data_dir)
    return ol.daily_outlook(price, ol.recent_trend(price, supply, cons), horizon_days)


def daily_outlook(spark: SparkSession, data_dir: str, horizon_days: int = 5,
                  output_dir: str | None = None) -> DataFrame:
    """Five-day heuristic outlook per zone, written as ``daily_outlook`` for the dashboard."""
    return write_table(_outlook(spark, data_dir, horizon_days),
                       output_path(spark, data_dir, "daily_outlook", output_dir))


def outlook_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Front-load / wait / shift advice per zone from the outlook."""
    return ol.outlook_advice(_outlook(spark, data_dir),
                             read_table(spark, data_dir, "price_zones"))


def daily_market_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows within five days of each zone's outlook anchor."""
    return ol.daily_market_context(*daily_inputs(spark, data_dir))


def context_briefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text brief per zone for an advice writer."""
    price, supply, cons = daily_inputs(spark, data_dir)
    outlook = ol.daily_outlook(price, ol.recent_trend(price, supply, cons))
    return ol.context_briefs(outlook, ol.daily_market_context(price, supply, cons))


def price_history_with_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last 30 daily prices and the five-day outlook per zone, end to end."""
    price, supply, cons = daily_inputs(spark, data_dir)
    outlook = ol.daily_outlook(price, ol.recent_trend(price, supply, cons))
    return ol.price_history_with_outlook(price, outlook)


def zone_dashboard_snapshot(spark: SparkSession, data_dir: str,
                            output_dir: str | None = None) -> DataFrame:
    """One dashboard row per zone, refreshed from the raw landings.

    Cleans the landings, writes the daily rollup tables, then builds and
    writes the snapshot from the written rollups.
    """
    prices = write_table(clean_prices(spark, data_dir),
                         output_path(spark, data_dir, "spot_prices_clean", output_dir))
    price = write_table(rollups.daily_mean_price(prices),
                        output_path(spark, data_dir, "daily_mean_price", output_dir))
    supply = write_table(rollups.daily_supply_pivot(clean_supply(spark, data_dir)),
                         output_path(spark, data_dir, "daily_supply_pivot", output_dir))
    cons = write_table(rollups.daily_consumption(clean_consumption(spark, data_dir)),
                       output_path(spark, data_dir, "daily_consumption", output_dir))
    trends = ol.recent_trend(price, supply, cons)
    outlook = ol.daily_outlook(price, trends)
    advice = ol.outlook_advice(outlook, read_table(spark, data_dir, "price_zones"))
    snap = ol.dashboard_snapshot(rollups.current_price(prices), rollups.latest_day_stats(prices),
                                 trends, outlook, advice)
    return write_table(snap, output_path(spark, data_dir, "zone_dashboard_snapshot", output_dir))


def approx_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate monthly price percentiles per zone."""
    return rollups.approx_price_percentiles(price_grid(spark, data_dir))
