"""Cleaning of the landed market, consumption, supply and weather tables.

Each ``clean_*`` returns ``(clean, quarantined)``: the clean table holds one
current row per business key, the quarantine holds rows set aside with a
``reason``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.text import normalize_company, normalize_zone, strip
from gridcast.operators.dedup import latest_per_key, split_known
from gridcast.sources.schemas import ACTUAL_VARIABLES, SUPPLY_VALUE_COLUMNS

PRICE_COLUMNS = ["PriceArea", "TimeUTC", "TimeDK", "DayAheadPriceEUR", "DayAheadPriceDKK",
                 "FetchedUTC"]
CONSUMPTION_COLUMNS = ["GridArea", "TimeUTC", "TimeDK", "Date", "PriceArea", "GridCompanyName",
                       "ConsumptionkWh", "FetchedUTC"]
SUPPLY_COLUMNS = ["PriceArea", "ForecastType", "HourUTC", "HourDK", "SupplyMWh", "ValueColumn"]
WEATHER_COLUMNS = ["region", "TimeDK", *ACTUAL_VARIABLES]

# Source labels of a technology mapped to one canonical name; other labels pass through.
SUPPLY_LABELS = {
    "Solar": "Solar",
    "SolarPower": "Solar",
    "Onshore Wind": "Onshore Wind",
    "OnshoreWindPower": "Onshore Wind",
    "Wind Onshore": "Onshore Wind",
    "Offshore Wind": "Offshore Wind",
    "OffshoreWindPower": "Offshore Wind",
    "Wind Offshore": "Offshore Wind",
}
# Value columns in order of preference: freshest vintage first.
SUPPLY_PREFERENCE = list(reversed(SUPPLY_VALUE_COLUMNS))


def reduce_prices(candidates: DataFrame) -> DataFrame:
    """One row per (PriceArea, TimeUTC): greatest FetchedUTC, then DKK, then EUR (nulls last)."""
    return latest_per_key(
        candidates, ["PriceArea", "TimeUTC"],
        order=["FetchedUTC", "DayAheadPriceDKK", "DayAheadPriceEUR", "TimeDK"],
        carry=PRICE_COLUMNS[2:]).select(*PRICE_COLUMNS)


def clean_spot_prices(spot: DataFrame, zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Landed day-ahead prices -> one current row per zone and record time."""
    norm = spot.withColumn("PriceArea", normalize_zone("PriceArea"))
    known, unknown = split_known(norm, zones, "PriceArea", "unknown_zone")
    return reduce_prices(known), unknown


def reduce_consumption(candidates: DataFrame) -> DataFrame:
    """One reading per (GridArea, TimeUTC): greatest FetchedUTC, ties to the greatest reading."""
    return latest_per_key(
        candidates, ["GridArea", "TimeUTC"],
        order=["FetchedUTC", "ConsumptionkWh", "TimeDK", "PriceArea", "GridCompanyName"],
        carry=CONSUMPTION_COLUMNS[2:]).select(*CONSUMPTION_COLUMNS)


def with_utc_day(readings: DataFrame) -> DataFrame:
    """Clean readings with ``DayUTC``, the UTC date of ``TimeUTC``: a partition
    column that never differs between versions of one (GridArea, TimeUTC)."""
    return readings.select(*CONSUMPTION_COLUMNS, F.to_date("TimeUTC").alias("DayUTC"))


def reduce_consumption_by_day(candidates: DataFrame) -> DataFrame:
    return with_utc_day(reduce_consumption(candidates))


def normalize_consumption(cons: DataFrame) -> DataFrame:
    """Normalise zone codes, grid-area codes and company names of landed readings."""
    return cons.withColumns({
        "PriceArea": normalize_zone("PriceArea"),
        "GridArea": strip("GridArea"),
        "GridCompanyName": normalize_company("GridCompanyName"),
    })


def clean_consumption(cons: DataFrame, zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Landed grid-area readings -> one current reading per grid area and hour."""
    known, unknown = split_known(normalize_consumption(cons), zones, "PriceArea", "unknown_zone")
    readings = known.where(F.col("ConsumptionkWh").isNotNull())
    return reduce_consumption(readings), unknown


def canonical_supply_label(col: str = "ForecastType"):
    """Stripped technology label, with source variants mapped to one name."""
    label = strip(col)
    out = label
    for source, target in SUPPLY_LABELS.items():
        out = F.when(label == source, F.lit(target)).otherwise(out)
    return out


def normalize_supply(supply: DataFrame) -> DataFrame:
    """Normalise zone codes and technology labels of landed supply forecasts."""
    return supply.withColumns({"PriceArea": normalize_zone("PriceArea"),
                               "ForecastType": canonical_supply_label()})


def _freshest_filled(rows: DataFrame) -> DataFrame:
    """Per zone the freshest value column that holds any value."""
    choice = F.coalesce(*[F.when(F.count(c) > 0, F.lit(c)) for c in SUPPLY_PREFERENCE])
    return rows.groupBy("PriceArea").agg(choice.alias("ValueColumn"))


def clean_supply(supply: DataFrame, zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Supply forecasts -> one value per zone, technology and hour.

    Per zone one value column is chosen over all its rows: the freshest
    vintage that holds any value (a per-zone choice, not a row-wise coalesce).
    """
    known, unknown = split_known(normalize_supply(supply), zones, "PriceArea", "unknown_zone")
    chosen = _freshest_filled(known)
    value = F.coalesce(*[F.when(F.col("ValueColumn") == c, F.col(c)) for c in SUPPLY_PREFERENCE])
    rows = (known.join(F.broadcast(chosen), "PriceArea")
            .withColumn("SupplyMWh", value)
            .where(F.col("SupplyMWh").isNotNull()))
    clean = latest_per_key(
        rows, ["PriceArea", "ForecastType", "HourUTC"],
        order=["TimestampUTC", "SupplyMWh", "HourDK"],
        carry=["HourDK", "SupplyMWh", "ValueColumn"]).select(*SUPPLY_COLUMNS)
    return clean, unknown


def supply_candidates(supply: DataFrame) -> DataFrame:
    """Normalised supply rows as merge candidates: each value column with what ranks it.

    Which column counts is known only once all rows of a zone are, so all of them are kept.
    """
    return supply.select("PriceArea", "ForecastType", "HourUTC", F.to_date("HourUTC").alias("DayUTC"), *[
        F.when(F.col(c).isNotNull(), F.struct("TimestampUTC", F.col(c).alias("SupplyMWh"), "HourDK")).alias(c)
        for c in SUPPLY_PREFERENCE])


def reduce_supply(candidates: DataFrame) -> DataFrame:
    """One row per zone, technology and hour: of each value column the latest value."""
    return candidates.groupBy("PriceArea", "ForecastType", "HourUTC", "DayUTC").agg(
        *[F.max(c).alias(c) for c in SUPPLY_PREFERENCE])


def current_supply(merged: DataFrame) -> DataFrame:
    """The clean supply table from merged rows that keep all value columns."""
    chosen = _freshest_filled(merged)
    best = F.coalesce(*[F.when(F.col("ValueColumn") == c, F.col(c)) for c in SUPPLY_PREFERENCE])
    return (merged.join(F.broadcast(chosen), "PriceArea").withColumn("_best", best).where(F.col("_best").isNotNull())
            .select("PriceArea", "ForecastType", "HourUTC", "_best.HourDK", "_best.SupplyMWh", "ValueColumn"))


def weather_candidates_from_actuals(actuals: DataFrame) -> DataFrame:
    """Historical observations as merge candidates: fetched before any reply
    (null FetchedUTC), and CET ranked over CEST for the repeated autumn hour."""
    return actuals.select(
        "region", "TimeDK", *ACTUAL_VARIABLES,
        F.lit(None).cast("timestamp_ntz").alias("FetchedUTC"),
        F.when(F.col("TimezoneAbbreviation") == "CET", 1).otherwise(0).cast("long")
        .alias("hour_rank"))


def weather_candidates_from_payloads(rows: DataFrame) -> DataFrame:
    """Flattened replies as merge candidates, the later position ranked higher."""
    return rows.select("region", "TimeDK", *ACTUAL_VARIABLES, "FetchedUTC",
                       F.col("position").cast("long").alias("hour_rank"))


def reduce_weather(candidates: DataFrame) -> DataFrame:
    """One observation per (region, TimeDK): latest fetch, then the later real hour,
    then the greatest temperature and pressure (nulls last)."""
    others = [v for v in ACTUAL_VARIABLES if v not in ("temperature_2m", "pressure_msl")]
    return latest_per_key(
        candidates.where(F.col("TimeDK").isNotNull()), ["region", "TimeDK"],
        order=["FetchedUTC", "hour_rank", "temperature_2m", "pressure_msl", *others],
        carry=ACTUAL_VARIABLES).select(*WEATHER_COLUMNS)


def clean_weather_actuals(actuals: DataFrame, payload_rows: DataFrame,
                          sites: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Historical observations plus flattened service replies -> one row per site and hour."""
    candidates = weather_candidates_from_actuals(actuals).unionByName(
        weather_candidates_from_payloads(payload_rows))
    known, unknown = split_known(candidates, sites, "region", "unknown_site")
    return reduce_weather(known), unknown
