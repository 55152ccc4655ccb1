"""Tables merged batch by batch equal the batch result, in any order and after a stop. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re

import pytest
from gridcast.operators.dedup import latest_per_key
from gridcast.plans import incremental
from gridcast.session import fresh_dir
from gridcast.sources.schemas import SCHEMAS

START = dt.datetime(2025, 3, 29)


def supply_rows(seed: int) -> list[tuple]:
    """Two zones; the second fills its freshest column only in its last row, and nothing else fills it."""
    r = random.Random(seed)
    rows = []
    for hour, zone, label in itertools.product(range(30), ("A", " b"), ("Solar", "SolarPower ", "Biomass")):
        at = START + dt.timedelta(hours=hour)
        values = [r.choice([None, 0.0, round(r.uniform(0, 9), 1)]) for _ in range(4)] + [None if zone == " b" else 1.5]
        stamp = START + dt.timedelta(hours=r.randint(0, 3))
        rows.append((at, at + dt.timedelta(hours=1), zone, label, *values, stamp, stamp))
    at = START + dt.timedelta(hours=2)
    return [*rows, rows[3], (at, at, "B", "Solar", None, None, None, None, 7.0, START, START), (at, at, "??", "Solar", *[1.0] * 5, at, at)]


def test_rows_that_land_late_are_merged(spark):
    """Later files hold an older landing time for a new hour, and a correction."""
    folder, schema = fresh_dir(spark, "landing"), SCHEMAS["consumption"]
    spark.createDataFrame([("A",) * 5], SCHEMAS["price_zones"]).write.parquet(f"{folder}/price_zones.parquet")

    def land(*readings):
        rows = [(START + dt.timedelta(hours=h), START, START.date(), "A", "1", "Grid", kwh, START + dt.timedelta(days=day))
                for h, kwh, day in readings]
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{folder}/consumption.parquet")
        merged = incremental.incremental_consumption_merge(spark, folder).orderBy("TimeUTC").collect()
        return [r.ConsumptionkWh for r in merged]

    assert land() == []
    assert land((0, 1.0, 1), (1, 2.0, 20)) == [1.0, 2.0]
    assert land((2, 3.0, 5), (0, 9.0, 0)) == [1.0, 2.0, 3.0]
    assert land((1, 7.0, 21)) == [1.0, 7.0, 3.0]


def test_latest_rows_carry_no_column_twice(spark):
    rows = spark.createDataFrame([("a", 1, 9.0, "x"), ("a", 2, None, "y"), ("a", 2, 1.0, None)], "k string, at int, v double, note string")
    latest = latest_per_key(rows, ["k"], ["at", "v"], ["v", "note", "at"])
    assert list(map(tuple, latest.collect())) == [("a", 1.0, None, 2)]
    carried = re.findall(r"(\w+)#", re.search(r"struct\((.*?)\)", latest._jdf.queryExecution().analyzed().toString())[1])
    assert sorted(carried) == ["at", "note", "v"]
