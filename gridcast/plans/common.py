"""Shared steps of the end-to-end jobs: cleaned inputs and table writes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from gridcast.operators import ingest, rollups, series
from gridcast.session import data_tag, work_dir
from gridcast.sources.feeds import flatten_weather_payloads
from gridcast.sources.tables import read_table

log = logging.getLogger(__name__)


def output_path(spark: SparkSession, data_dir: str, name: str, output_dir: str | None = None) -> str:
    """Where job output ``name`` goes: under ``output_dir`` if given, else to the
    part of the work folder kept for ``data_dir``."""
    return f"{output_dir.rstrip('/')}/{name}" if output_dir else work_dir(
        spark, "tables", data_tag(data_dir), "jobs", name)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet, replacing an earlier version, and return the written table.

    Partitions that the new version lacks go as well. Rows are brought together
    by partition first, so that a partition gets few files. Reading the table
    back cuts the lineage: later steps start from files.
    """
    rows = df.hint("rebalance", *partition_by) if partition_by else df
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    out = df.sparkSession.read.parquet(path)
    return out.select(*df.columns)


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.clean_spot_prices(read_table(spark, data_dir, "spot_prices"),
                                    read_table(spark, data_dir, "price_zones"))[0]


def clean_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.clean_consumption(read_table(spark, data_dir, "consumption"),
                                    read_table(spark, data_dir, "price_zones"))[0]


def clean_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.clean_supply(read_table(spark, data_dir, "supply_forecasts"),
                               read_table(spark, data_dir, "price_zones"))[0]


def clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = flatten_weather_payloads(read_table(spark, data_dir, "weather_payloads"))
    return ingest.clean_weather_actuals(read_table(spark, data_dir, "weather_actuals"), rows,
                                        read_table(spark, data_dir, "weather_sites"))[0]


def price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.hourly_price_grid(clean_prices(spark, data_dir))


def daily_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(daily price, daily supply, daily consumption) rollups from the raw landings."""
    return (rollups.daily_mean_price(clean_prices(spark, data_dir)),
            rollups.daily_supply_pivot(clean_supply(spark, data_dir)),
            rollups.daily_consumption(clean_consumption(spark, data_dir)))
