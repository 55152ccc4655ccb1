"""One-pass profiles of the landed tables (as landed: repeats and dirt included).

Each profile is a single aggregation; per-column statistics are computed in
the same pass and unpivoted afterwards with one generator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.text import normalize_zone, strip
from gridcast.sources.schemas import SUPPLY_VALUE_COLUMNS


def profile_prices(spot: DataFrame) -> DataFrame:
    return spot.agg(
        F.count("*").alias("n_rows"), F.min("TimeUTC").alias("first_time"),
        F.max("TimeUTC").alias("last_time"),
        F.array_sort(F.collect_set(normalize_zone("PriceArea"))).alias("areas"),
        F.min("DayAheadPriceEUR").alias("min_eur"), F.max("DayAheadPriceEUR").alias("max_eur"),
        F.avg("DayAheadPriceEUR").alias("mean_eur"), F.min("DayAheadPriceDKK").alias("min_dkk"),
        F.max("DayAheadPriceDKK").alias("max_dkk"), F.avg("DayAheadPriceDKK").alias("mean_dkk"))


def profile_consumption(cons: DataFrame) -> DataFrame:
    return cons.agg(
        F.count("*").alias("n_rows"),
        F.coalesce(F.sum("ConsumptionkWh"), F.lit(0.0)).alias("total_kwh"),
        F.count_if(F.col("ConsumptionkWh").isNull()).alias("n_null_readings"),
        F.min("TimeUTC").alias("first_time"), F.max("TimeUTC").alias("last_time"))


def _unpivot_stats(agg: DataFrame, columns: list[str], stats: list[str],
                   shared: list[str], name: str = "column") -> DataFrame:
    cells = F.array(*[F.struct(F.lit(c).alias(name),
                               *[F.col(f"_{s}_{c}").alias(s) for s in stats]) for c in columns])
    return agg.select(*shared, F.inline(cells)).select(name, *stats, *shared)


def profile_supply(supply: DataFrame) -> DataFrame:
    cols = SUPPLY_VALUE_COLUMNS
    agg = supply.agg(
        *[F.count(c).alias(f"_non_missing_{c}") for c in cols],
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(f"_total_{c}") for c in cols],
        F.count("*").alias("n_rows"), F.min("HourUTC").alias("first_time"),
        F.max("HourUTC").alias("last_time"),
        F.countDistinct(normalize_zone("PriceArea")).alias("n_areas"),
        F.countDistinct(strip("ForecastType")).alias("n_types"))
    return _unpivot_stats(agg, cols, ["non_missing", "total"],
                          ["n_rows", "first_time", "last_time", "n_areas", "n_types"])


def profile_weather_table(df: DataFrame, source_table: str, columns: list[str]) -> DataFrame:
    agg = df.agg(*[F.count(c).alias(f"_non_null_{c}") for c in columns],
                 F.count("*").alias("n_rows"), F.min("TimeDK").alias("first_time"),
                 F.max("TimeDK").alias("last_time"),
                 F.countDistinct("region").alias("n_regions"))
    out = _unpivot_stats(agg, columns, ["non_null"],
                         ["n_rows", "first_time", "last_time", "n_regions"])
    return out.select(F.lit(source_table).alias("source_table"), *out.columns)
