"""Incremental maintenance of the clean price and consumption tables.

Both jobs keep a partitioned Parquet table current by merging only new
landings into the partitions they touch (see :mod:`gridcast.operators.upsert`)
and keep a small ledger of what has been merged, so a rerun or a resumed run
after a stop changes nothing that is already right.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import ingest
from gridcast.operators.dedup import split_known
from gridcast.operators.upsert import (ledger_ids, merge_into, new_files, read_merged, record_ids,
                                       rows_of_files, table_exists)
from gridcast.session import checkpoint_dir, data_tag, work_dir
from gridcast.sources.feeds import flatten_market_pages
from gridcast.sources.schemas import SCHEMAS
from gridcast.sources.tables import read_table

# By day alone: a folder per zone and day would make their number grow with the zones.
PRICE_PARTITIONS = ["Day"]


def with_day(prices: DataFrame) -> DataFrame:
    """Clean price rows with their partition column ``Day`` (UTC date of the record)."""
    return prices.select(*ingest.PRICE_COLUMNS, F.to_date("TimeUTC").alias("Day"))


def reduce_prices_by_day(df: DataFrame) -> DataFrame:
    return with_day(ingest.reduce_prices(df))


def upsert_spot_prices(spark: SparkSession, data_dir: str, table_dir: str | None = None
                       ) -> DataFrame:
    """Merge price-feed pages into the clean price table; the latest landing wins.

    Each run merges the ``spot_prices`` files that landed or changed since the last
    one and the readable records of new pages, quarantines unreadable pages,
    unknown zones and records without a time, then records what it merged.
    """
    # Tables partitioned by zone and day lie in the folder above and are not read.
    base = f"{table_dir or work_dir(spark, 'tables', data_tag(data_dir), 'spot_prices_current')}/by_day"
    table, ledger, quarantine = f"{base}/table", f"{base}/merged_pages", f"{base}/quarantine"
    zones = read_table(spark, data_dir, "price_zones")
    landed = read_table(spark, data_dir, "spot_prices")
    files = new_files(spark, landed, f"{base}/merged_files").toArrow()
    if len(files) or not table_exists(spark, table):
        clean, _ = ingest.clean_spot_prices(rows_of_files(landed, files.column("path").to_pylist()), zones)
        merge_into(spark, table, with_day(clean), reduce_prices_by_day, PRICE_PARTITIONS)
        record_ids(spark.createDataFrame(files), f"{base}/merged_files")
    pages = read_table(spark, data_dir, "market_pages")
    done = ledger_ids(spark, ledger, "page_id")
    if done is not None:
        pages = pages.join(done, "page_id", "left_anti")
    checkpoint_dir(spark)
    pages = pages.checkpoint()
    if not pages.isEmpty():
        records, rejected = flatten_market_pages(pages)
        timed = records.where(F.col("TimeUTC").isNotNull())
        known, unknown = split_known(timed, zones, "PriceArea", "unknown_zone")
        untimed = records.where(F.col("TimeUTC").isNull()).withColumn("reason", F.lit("no_time"))
        bad_records = unknown.unionByName(untimed).select("page_id", "reason")
        (rejected.select("page_id", "reason").unionByName(bad_records)
         .write.mode("append").parquet(quarantine))
        merge_into(spark, table, with_day(known), reduce_prices_by_day, PRICE_PARTITIONS)
        record_ids(pages.select("page_id"), ledger)
    return read_merged(spark, table, ingest.PRICE_COLUMNS)


def incremental_consumption_merge(spark: SparkSession, data_dir: str,
                                  cutoff: dt.datetime | None = None,
                                  table_dir: str | None = None) -> DataFrame:
    """Keep the clean consumption table current by merging newly landed readings.

    On first use the table is built from the rows landed up to ``cutoff``
    (default: seven days before the newest landing), then the later ones are
    merged. From then on every run merges the files that landed or changed since
    the last one, whatever the landing times in them, into the day partitions
    they touch (by UTC day).
    """
    base = table_dir or work_dir(spark, "tables", data_tag(data_dir), "consumption_current")
    table, ledger = f"{base}/table", f"{base}/merged_files"
    landed = read_table(spark, data_dir, "consumption")
    zones = read_table(spark, data_dir, "price_zones")

    def merge(rows: DataFrame) -> None:
        fresh, _ = ingest.clean_consumption(rows, zones)
        merge_into(spark, table, ingest.with_utc_day(fresh), ingest.reduce_consumption_by_day, ["DayUTC"])

    files = new_files(spark, landed, ledger).toArrow()
    fresh = rows_of_files(landed, files.column("path").to_pylist())
    if not table_exists(spark, table):
        newest = landed.agg(F.max("FetchedUTC")).first()[0]
        if newest is None:
            return ingest.clean_consumption(landed, zones)[0]
        cutoff = cutoff or newest - dt.timedelta(days=7)
        merge(fresh.where(F.col("FetchedUTC") <= F.lit(cutoff)))
        fresh = fresh.where(F.col("FetchedUTC") > F.lit(cutoff))
    if len(files):
        merge(fresh)
        record_ids(spark.createDataFrame(files), ledger)
    return read_merged(spark, table, ingest.CONSUMPTION_COLUMNS,
                       schema=SCHEMAS["consumption"])
