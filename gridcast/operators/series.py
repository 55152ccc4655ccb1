"""Hourly price series per zone: the complete grid, recency and train/test split.

A zone's hourly series is one window partition. Its length is bounded by the
time span (about 8,800 rows per year), not by the volume of landed data,
which is reduced to one row per zone and hour before any window runs.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.timeutil import LOCAL_TZ, hour_floor, utc_to_local

GRID_COLUMNS = ["PriceArea", "HourUTC", "HourDK", "PriceDKK", "filled"]


def series_window(key: str = "PriceArea", ts: str = "HourUTC"):
    return Window.partitionBy(key).orderBy(ts)


def spread_zones(rows: DataFrame) -> DataFrame:
    """Deal zones out to a task each, or to as many tasks as shuffles have.

    Without a number Spark would bring small tables together in one task, however
    much is computed from each of their rows. More tasks than zones would only
    prepare the same wide plan for nothing. ``rows`` are read twice.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    zones = rows.select("PriceArea").distinct().count()
    return rows.repartition(max(1, min(tasks, zones)), "PriceArea")


def hourly_price_grid(prices: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Complete hourly series per zone from clean price records.

    Records are averaged per UTC hour (quarter-hours resampled); every hour
    between a zone's first and last priced hour is present, gaps take the
    nearest earlier price and are flagged ``filled``.
    """
    hourly = (prices.where(F.col("DayAheadPriceDKK").isNotNull())
              .groupBy("PriceArea", hour_floor("TimeUTC").alias("HourUTC"))
              .agg(F.avg("DayAheadPriceDKK").alias("_price")))
    bounds = hourly.groupBy("PriceArea").agg(F.min("HourUTC").alias("_lo"),
                                             F.max("HourUTC").alias("_hi"))
    hours = bounds.select(
        "PriceArea",
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 HOUR"))).alias("HourUTC"))
    w = series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (hours.join(hourly, ["PriceArea", "HourUTC"], "left")
            .select("PriceArea", "HourUTC", utc_to_local("HourUTC", tz).alias("HourDK"),
                    F.last("_price", ignorenulls=True).over(w).alias("PriceDKK"),
                    F.col("_price").isNull().alias("filled")))


def last_n_hours(grid: DataFrame, n: int = 720) -> DataFrame:
    """The ``n`` newest grid rows per zone with ``recency`` 1 for the newest.

    The ``row_number() <= n`` filter is planned as a window group limit, so
    each task keeps only its top ``n`` rows per zone before the shuffle.
    """
    w = Window.partitionBy("PriceArea").orderBy(F.col("HourUTC").desc())
    return (grid.withColumn("recency", F.row_number().over(w))
            .where(F.col("recency") <= n)
            .select(*GRID_COLUMNS, "recency"))


def time_series_split(grid: DataFrame, test_fraction: float = 0.15) -> DataFrame:
    """Chronological split per zone: the first ``floor(n * (1 - f))`` rows are train.

    The train size is computed in decimal arithmetic so that, e.g., 1,000 rows
    at 0.2 give exactly 800.
    """
    keep = Decimal(1) - Decimal(str(test_fraction))
    ordered = series_window()
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    n = F.count("*").over(whole)
    n_train = F.floor(n.cast("decimal(20,0)") * F.lit(keep))
    return (grid.withColumn("row_index", F.row_number().over(ordered).cast("long"))
            .withColumn("split", F.when(F.col("row_index") <= n_train, "train").otherwise("test"))
            .select("PriceArea", "HourUTC", "HourDK", "PriceDKK", "filled", "row_index", "split"))
