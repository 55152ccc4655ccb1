"""Data-quality reports: quarantine counts and duplicate statistics of landings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.text import normalize_zone
from gridcast.functions.timeutil import add_hours
from gridcast.operators.dedup import bounded_broadcast

# Business keys of the landing tables, as landed (no normalisation).
LANDING_KEYS = {
    "spot_prices": ["PriceArea", "TimeUTC"],
    "consumption": ["GridArea", "TimeUTC"],
    "supply_forecasts": ["PriceArea", "ForecastType", "HourUTC"],
    "weather_actuals": ["region", "TimeDK"],
    "weather_forecasts": ["region", "TimeDK"],
}


def count_unknown(df: DataFrame, key, dim: DataFrame, dim_key: str) -> DataFrame:
    """Number of rows of ``df`` whose ``key`` expression is not in ``dim``."""
    codes = bounded_broadcast(dim.select(F.col(dim_key).alias("_k")).distinct())
    return (df.select(key.alias("_k")).join(codes, "_k", "left_anti")
            .agg(F.count("*").alias("n")))


def quarantine_counts(parts: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Union of one-row counts ``(source_table, reason, n)``, keeping rows with n > 0."""
    rows = [df.select(F.lit(t).alias("source_table"), F.lit(r).alias("reason"),
                      F.col("n").cast("long").alias("n")) for t, r, df in parts]
    return reduce(DataFrame.unionByName, rows).where(F.col("n") > 0)


def duplicate_stats(df: DataFrame, source_table: str, keys: list[str]) -> DataFrame:
    """Rows, distinct rows, keys and keys re-sent with other values, for one table.

    Two aggregations: identical rows collapse first (map-side), then variants
    are counted per key; nulls compare equal throughout.
    """
    variants = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    per_key = variants.groupBy(*keys).agg(F.count("*").alias("_variants"),
                                          F.sum("_copies").alias("_rows"))
    return per_key.agg(
        F.lit(source_table).alias("source_table"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum("_variants"), F.lit(0)).cast("long").alias("n_distinct_rows"),
        F.count("*").alias("n_keys"),
        F.count_if(F.col("_variants") > 1).alias("n_conflicting_keys"))


def zone_key(col: str = "PriceArea"):
    return normalize_zone(col)


def missing_ranges(hours: DataFrame) -> DataFrame:
    """Unbroken runs of missing hours per ``feed`` and ``series``, given the hours that are there (``HourUTC``).

    A series is checked from its own first hour to the last hour of any series
    of its feed. Repeated rows change nothing; a series without gaps gives no row.
    """
    present = hours.distinct()
    ends = present.groupBy("feed").agg(add_hours(F.max("HourUTC"), 1).alias("_end"))
    following = F.lead("HourUTC").over(Window.partitionBy("feed", "series").orderBy("HourUTC"))
    gaps = (present.withColumn("_next", following).join(ends, "feed")
            .select("feed", "series", add_hours("HourUTC", 1).alias("GapStartUTC"),
                    F.coalesce("_next", "_end").alias("GapEndUTC"))
            .where("GapEndUTC > GapStartUTC"))
    length = F.expr("extract(DAY FROM GapEndUTC - GapStartUTC) * 24 + extract(HOUR FROM GapEndUTC - GapStartUTC)")
    return gaps.withColumn("n_hours", length.cast("long"))
