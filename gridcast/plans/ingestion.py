"""Ingestion jobs: landed tables -> clean current tables plus quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import ingest
from gridcast.plans.common import output_path, write_table
from gridcast.sources.feeds import flatten_market_pages, flatten_weather_payloads
from gridcast.sources.price_files import read_price_files, type_price_rows
from gridcast.sources.tables import read_table


def ingest_spot_prices(spark: SparkSession, data_dir: str, output_dir: str | None = None
                       ) -> DataFrame:
    """Clean day-ahead prices: one current row per (PriceArea, TimeUTC).

    Writes ``spot_prices_clean`` and ``spot_prices_quarantine`` (unknown zone
    codes, with the reason); a rerun replaces both.
    """
    clean, bad = ingest.clean_spot_prices(read_table(spark, data_dir, "spot_prices"),
                                          read_table(spark, data_dir, "price_zones"))
    write_table(bad, output_path(spark, data_dir, "spot_prices_quarantine", output_dir))
    return write_table(clean, output_path(spark, data_dir, "spot_prices_clean", output_dir))


def ingest_price_csv_files(spark: SparkSession, folder: str, zones: DataFrame, output_dir: str | None = None
                           ) -> DataFrame:
    """Clean day-ahead prices from CSV files with headers of their own: one current row per (PriceArea, TimeUTC).

    Writes ``price_files_clean``, ``price_files_quarantine`` (rows without a
    readable time or a known zone) and ``price_files_rejected`` (files without a
    known zone, time or price column), each with the reason.
    """
    rows, rejected = read_price_files(spark, folder)
    typed = type_price_rows(rows)
    clean, unknown = ingest.clean_spot_prices(typed.where("TimeUTC IS NOT NULL"), zones)
    untimed = typed.where("TimeUTC IS NULL").withColumn("reason", F.lit("unreadable_time"))
    write_table(rejected, output_path(spark, folder, "price_files_rejected", output_dir))
    write_table(unknown.unionByName(untimed), output_path(spark, folder, "price_files_quarantine", output_dir))
    return write_table(clean, output_path(spark, folder, "price_files_clean", output_dir))


def ingest_consumption(spark: SparkSession, data_dir: str, output_dir: str | None = None
                       ) -> DataFrame:
    """Clean consumption: one current reading per (GridArea, TimeUTC), partitioned by Date."""
    clean, bad = ingest.clean_consumption(read_table(spark, data_dir, "consumption"),
                                          read_table(spark, data_dir, "price_zones"))
    write_table(bad, output_path(spark, data_dir, "consumption_quarantine", output_dir))
    return write_table(clean, output_path(spark, data_dir, "consumption_clean", output_dir), ["Date"])


def ingest_supply_forecasts(spark: SparkSession, data_dir: str, output_dir: str | None = None
                            ) -> DataFrame:
    """Clean supply forecasts: one value per (PriceArea, ForecastType, HourUTC)."""
    clean, bad = ingest.clean_supply(read_table(spark, data_dir, "supply_forecasts"),
                                     read_table(spark, data_dir, "price_zones"))
    write_table(bad, output_path(spark, data_dir, "supply_quarantine", output_dir))
    return write_table(clean, output_path(spark, data_dir, "supply_clean", output_dir))


def flatten_market_pages_job(spark: SparkSession, data_dir: str, output_dir: str | None = None
                             ) -> DataFrame:
    """Typed records of the readable price-feed pages; rejected pages are written
    to ``market_pages_rejected`` with their page_id and reason."""
    records, rejected = flatten_market_pages(read_table(spark, data_dir, "market_pages"))
    write_table(rejected, output_path(spark, data_dir, "market_pages_rejected", output_dir))
    return records


def flatten_weather_payloads_job(spark: SparkSession, data_dir: str,
                                 output_dir: str | None = None) -> DataFrame:
    """Hourly rows of the readable weather replies; rejected replies are written
    to ``weather_payloads_rejected`` with their payload_id and reason."""
    rows, rejected = flatten_weather_payloads(read_table(spark, data_dir, "weather_payloads"))
    write_table(rejected, output_path(spark, data_dir, "weather_payloads_rejected", output_dir))
    return rows


def ingest_weather_actuals(spark: SparkSession, data_dir: str, output_dir: str | None = None
                           ) -> DataFrame:
    """One clean observation per (region, TimeDK) from history plus newer replies."""
    rows, rejected = flatten_weather_payloads(read_table(spark, data_dir, "weather_payloads"))
    clean, unknown = ingest.clean_weather_actuals(
        read_table(spark, data_dir, "weather_actuals"), rows,
        read_table(spark, data_dir, "weather_sites"))
    write_table(rejected, output_path(spark, data_dir, "weather_payloads_rejected", output_dir))
    write_table(unknown.select("region", "TimeDK", "FetchedUTC", "reason"),
                output_path(spark, data_dir, "weather_quarantine", output_dir))
    return write_table(clean, output_path(spark, data_dir, "weather_clean", output_dir))
