"""Declared schemas of the landing tables.

Reading with a declared schema (instead of inferring it) pins column types,
lets the Parquet reader prune columns and push filters, and makes a missing
or renamed column fail loudly at analysis time.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TS = TimestampNTZType()
STR = StringType()
DBL = DoubleType()

# Observed weather variables, in the order of the service's payloads.
ACTUAL_VARIABLES = [
    "wind_speed_10m", "wind_direction_10m", "wind_speed_100m", "wind_direction_100m",
    "shortwave_radiation", "cloud_cover", "temperature_2m", "pressure_msl",
]
# Forecast variables; the 120 m wind is compared with the 100 m observation.
FORECAST_VARIABLES = [
    "wind_speed_10m", "wind_direction_10m", "wind_speed_120m", "wind_direction_120m",
    "shortwave_radiation", "cloud_cover", "temperature_2m", "pressure_msl",
]
# Earlier model runs carried per forecast variable: <var>_previous_day1..5.
LEAD_DAYS = [1, 2, 3, 4, 5]
# Supply forecast vintages, oldest to freshest.
SUPPLY_VALUE_COLUMNS = [
    "ForecastDayAhead", "ForecastIntraday", "Forecast5Hour", "Forecast1Hour", "ForecastCurrent",
]

WEATHER_SHARED = [
    ("TimeDK", TS), ("region", STR), ("Latitude", DBL), ("Longitude", DBL),
    ("Elevation", DBL), ("Timezone", STR), ("TimezoneAbbreviation", STR),
]

SCHEMAS: dict[str, StructType] = {
    "price_zones": _struct(
        ("PriceArea", STR), ("ZoneName", STR), ("Country", STR), ("Currency", STR),
        ("Timezone", STR)),
    "spot_prices": _struct(
        ("TimeUTC", TS), ("TimeDK", TS), ("PriceArea", STR), ("DayAheadPriceEUR", DBL),
        ("DayAheadPriceDKK", DBL), ("FetchedUTC", TS)),
    "market_pages": _struct(
        ("page_id", LongType()), ("dataset", STR), ("request_offset", IntegerType()),
        ("FetchedUTC", TS), ("body", STR)),
    "consumption": _struct(
        ("TimeUTC", TS), ("TimeDK", TS), ("Date", DateType()), ("PriceArea", STR),
        ("GridArea", STR), ("GridCompanyName", STR), ("ConsumptionkWh", DBL),
        ("FetchedUTC", TS)),
    "supply_forecasts": _struct(
        ("HourUTC", TS), ("HourDK", TS), ("PriceArea", STR), ("ForecastType", STR),
        *[(c, DBL) for c in SUPPLY_VALUE_COLUMNS],
        ("TimestampUTC", TS), ("TimestampDK", TS)),
    "weather_sites": _struct(
        ("region", STR), ("Latitude", DBL), ("Longitude", DBL), ("Elevation", DBL),
        ("Timezone", STR), ("PriceArea", STR)),
    "weather_actuals": _struct(*WEATHER_SHARED, *[(v, DBL) for v in ACTUAL_VARIABLES]),
    "weather_payloads": _struct(
        ("payload_id", LongType()), ("region", STR), ("FetchedUTC", TS), ("body", STR)),
    "weather_forecasts": _struct(
        *WEATHER_SHARED,
        *[(f"{v}{suffix}", DBL)
          for v in FORECAST_VARIABLES
          for suffix in [""] + [f"_previous_day{d}" for d in LEAD_DAYS]]),
    "price_forecasts": _struct(
        ("forecast_id", LongType()), ("PriceArea", STR), ("IssuedUTC", TS),
        ("horizon_h", IntegerType()), ("q10", DBL), ("q50", DBL), ("q90", DBL)),
    "advice_replies": _struct(
        ("reply_id", LongType()), ("PriceArea", STR), ("RequestedUTC", TS), ("reply", STR)),
}

# Declared record schema of a price-feed page. Every leaf is read as text so
# that numbers, numeric text and junk can be told apart after parsing.
MARKET_RECORD_SCHEMA = (
    "array<struct<TimeUTC: string, TimeDK: string, PriceArea: string, "
    "DayAheadPriceEUR: string, DayAheadPriceDKK: string>>"
)
