"""Jobs on a few rows worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from gridcast.operators import rollups, slicing

NOON = dt.datetime(2024, 3, 1, 12)


def test_consumption_cost_counts_unpriced_readings(spark):
    hour = dt.timedelta(hours=1)
    readings = spark.createDataFrame(
        [("A", NOON.date(), "Z1", NOON, 2000.0), ("A", NOON.date(), "Z2", NOON, 1000.0),
         ("A", NOON.date(), "Z1", NOON + hour, 500.0), ("B", NOON.date(), "Z3", NOON, 700.0)],
        "GridCompanyName string, Date date, PriceArea string, TimeUTC timestamp_ntz, ConsumptionkWh double")
    grid = spark.createDataFrame([("Z1", NOON, 100.0, False), ("Z2", NOON, -50.0, False), ("Z1", NOON + hour, 100.0, True)],
                                 "PriceArea string, HourUTC timestamp_ntz, PriceDKK double, filled boolean")
    got = sorted(map(tuple, rollups.consumption_cost_by_company(readings, grid).collect()))
    march = dt.date(2024, 3, 1)
    assert got == [("A", march, 2, 1, 3.0, 150.0, 50.0), ("B", march, 0, 1, 0.0, 0.0, None)]


def test_slice_returns_every_listed_column_and_refuses_unknown_ones(spark):
    prices = spark.createDataFrame([("Z1", NOON, NOON, 1.0, 7.0, NOON)], SLICE_SCHEMA)
    assert slicing.price_slice(prices, columns=["FetchedUTC"]).columns == ["PriceArea", "TimeUTC", "FetchedUTC"]
    with pytest.raises(ValueError, match="PriceDKK"):
        slicing.price_slice(prices, columns=["PriceDKK"])


SLICE_SCHEMA = ("PriceArea string, TimeUTC timestamp_ntz, TimeDK timestamp_ntz, DayAheadPriceEUR double, "
                "DayAheadPriceDKK double, FetchedUTC timestamp_ntz")
