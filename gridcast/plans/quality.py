"""Profiles and data-quality reports over the landed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.timeutil import hour_floor
from gridcast.operators import profiles as pf
from gridcast.operators import quality as qa
from gridcast.plans.common import clean_consumption, clean_prices, clean_supply
from gridcast.sources.feeds import flatten_market_pages, flatten_weather_payloads
from gridcast.sources.schemas import ACTUAL_VARIABLES, SCHEMAS
from gridcast.sources.tables import read_table


def profile_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.profile_prices(read_table(spark, data_dir, "spot_prices"))


def profile_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.profile_consumption(read_table(spark, data_dir, "consumption"))


def profile_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.profile_supply(read_table(spark, data_dir, "supply_forecasts"))


def profile_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    forecast_cols = [f.name for f in SCHEMAS["weather_forecasts"].fields][7:]
    return pf.profile_weather_table(
        read_table(spark, data_dir, "weather_actuals"), "weather_actuals", ACTUAL_VARIABLES
    ).unionByName(pf.profile_weather_table(
        read_table(spark, data_dir, "weather_forecasts"), "weather_forecasts", forecast_cols))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows set aside by the ingestion jobs, per source table and reason."""
    zones = read_table(spark, data_dir, "price_zones")
    sites = read_table(spark, data_dir, "weather_sites")
    payloads = read_table(spark, data_dir, "weather_payloads")
    parts = [
        (t, "unknown_zone",
         qa.count_unknown(read_table(spark, data_dir, t), qa.zone_key(), zones, "PriceArea"))
        for t in ("spot_prices", "consumption", "supply_forecasts")]
    _, bad_pages = flatten_market_pages(read_table(spark, data_dir, "market_pages"))
    _, bad_replies = flatten_weather_payloads(payloads)
    parts += [
        ("market_pages", "unreadable_page", bad_pages.agg(F.count("*").alias("n"))),
        ("weather_payloads", "unreadable_reply", bad_replies.agg(F.count("*").alias("n"))),
        ("weather_payloads", "unknown_site",
         qa.count_unknown(payloads, F.col("region"), sites, "region")),
    ]
    return qa.quarantine_counts(parts)


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeats and conflicting re-sends per landing table."""
    parts = [qa.duplicate_stats(read_table(spark, data_dir, t), t, keys)
             for t, keys in qa.LANDING_KEYS.items()]
    return reduce(DataFrame.unionByName, parts)


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time ranges missing from the clean prices, readings and supply forecasts, to fetch them again."""
    prices = clean_prices(spark, data_dir).where("DayAheadPriceDKK IS NOT NULL")
    feeds = [("spot_prices", prices, "PriceArea", "TimeUTC"),
             ("consumption", clean_consumption(spark, data_dir), "GridArea", "TimeUTC"),
             ("supply_forecasts", clean_supply(spark, data_dir), "concat(PriceArea, '/', ForecastType)", "HourUTC")]
    return qa.missing_ranges(reduce(DataFrame.unionByName, [
        rows.select(F.lit(feed).alias("feed"), F.expr(series).alias("series"), hour_floor(time).alias("HourUTC"))
        for feed, rows, series, time in feeds]))
