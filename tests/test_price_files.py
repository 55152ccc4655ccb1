"""Price files with headers and times of their own. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridcast.functions.timeutil import local_to_utc, parse_ntz, parse_zoned
from gridcast.operators import slicing
from gridcast.plans.ingestion import ingest_price_csv_files
from gridcast.sources.columns import conform_columns

H = dt.datetime


def test_files_with_different_headers_make_one_table(spark, tmp_path):
    files = {
        "a.csv": "TimeUTC,TimeDK,PriceArea,DayAheadPriceEUR,DayAheadPriceDKK,FetchedUTC\n"
                 "2025-10-26T00:00:00,2025-10-26T02:00:00,DK1,1.5,11,2025-10-25T12:00:00\n"
                 "someday,soon,DK1,1,7,2025-10-25T12:00:00\n",
        # The repeated autumn hour: only the offset tells both apart.
        "b.csv": '﻿FetchedUTC,"TimeDK",DayAheadPriceDKK,DayAheadPriceEUR,PriceArea,note\n'
                 '2025-10-25T13:00:00,2025-10-26T02:00:00+02:00,12,n/a," dk1","x, y"\n'
                 "2025-10-25T13:00:00,2025-10-26T02:00:00+01:00,1.3e1,Infinity,DK1,\n"
                 "2025-10-25T13:00:00,2025-10-26T02:00:00+01:00,1,1,XX,\n",
        "c.csv": "hourdk,SpotPriceDKK,PriceArea\n2025-07-01T12:00,12d,DK1\n2025-10-26T02:30,5,DK1\n",
        "d.csv": "TimeUTC,PriceArea,Temperature\n2025-07-01T12:00,DK1,20\n",
        "e.csv": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    zones = spark.createDataFrame([("DK1",)], "PriceArea string")
    out = str(tmp_path / "out")
    got = ingest_price_csv_files(spark, str(tmp_path / "*.csv"), zones, out).orderBy("TimeUTC").collect()
    fetched = H(2025, 10, 25, 13)
    assert [tuple(r) for r in got] == [
        ("DK1", H(2025, 7, 1, 10), H(2025, 7, 1, 12), None, None, None),
        ("DK1", H(2025, 10, 26, 0), H(2025, 10, 26, 2), None, 12.0, fetched),
        ("DK1", H(2025, 10, 26, 1), H(2025, 10, 26, 2), None, 13.0, fetched)]
    bad = spark.read.parquet(f"{out}/price_files_quarantine")
    assert sorted((r.reason, r.source_file[-5:]) for r in bad.collect()) == [
        ("unknown_zone", "b.csv"), ("unreadable_time", "a.csv"), ("unreadable_time", "c.csv")]
    assert [(r.reason, r.source_file[-5:]) for r in spark.read.parquet(f"{out}/price_files_rejected").collect()] == [
        ("no_price_column", "d.csv")]


@pytest.mark.parametrize("text,plain,zoned", [
    ("2025-10-26T02:00:00", H(2025, 10, 26, 2), None), (" 2025-10-26 02:00 ", H(2025, 10, 26, 2), None),
    ("2025-10-26", H(2025, 10, 26), None), ("2025-10-26T02:00:00.250", H(2025, 10, 26, 2, 0, 0, 250000), None),
    ("2025-10-26T02:00+01:00", None, H(2025, 10, 26, 1)), ("2025-10-26T02:00:00-0330", None, H(2025, 10, 26, 5, 30)),
    ("2025-10-26T02:00Z", None, H(2025, 10, 26, 2)), ("2025-10-26T02:00+02", None, H(2025, 10, 26)),
    ("2024", None, None), ("2025-13-01T00:00", None, None), ("", None, None), (None, None, None), ("noon", None, None)])
def test_time_text(spark, text, plain, zoned):
    row = spark.createDataFrame([(text,)], "t string").select(parse_ntz("t"), parse_zoned("t")).first()
    assert tuple(row) == (plain, zoned)


def test_local_times_that_clocks_skip_or_repeat_have_no_utc_time(spark):
    times = [H(2025, 10, 26, 1, 59), H(2025, 10, 26, 2), H(2025, 10, 26, 2, 59), H(2025, 10, 26, 3), H(2025, 3, 30, 2, 30)]
    rows = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz").select(local_to_utc("t")).collect()
    assert [r[0] for r in rows] == [H(2025, 10, 25, 23, 59), None, None, H(2025, 10, 26, 2), None]


def test_columns_are_bound_by_their_first_known_name(spark):
    df = spark.createDataFrame([(1, 2, 3)], "SpotPrice int, hourdk int, TimeDK int")
    got = conform_columns(df, {"time": ["TimeDK", "HourDK"], "price": ["Price", "SpotPrice"], "zone": ["Area"]})
    assert got.first().asDict() == {"time": 3, "price": 1, "zone": None}


def test_slice_starts_a_year_before_a_given_end(spark):
    prices = spark.range(5).select(F.lit("DK1").alias("PriceArea"), F.expr(
        "make_timestamp_ntz(2020 + CAST(id AS INT), 6, 1, 0, 0, 0)").alias("TimeUTC"))
    got = slicing.price_slice(prices, end=H(2022, 6, 1), columns=[]).collect()
    assert [r.TimeUTC.year for r in got] == [2021]
