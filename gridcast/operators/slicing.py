"""Range scans and sorted pages of the clean price table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.text import normalize_zone

PRICE_VALUE_COLUMNS = ["TimeDK", "DayAheadPriceEUR", "DayAheadPriceDKK"]
DEFAULT_SORT = [("DayAheadPriceDKK", "desc"), ("PriceArea", "asc"), ("TimeUTC", "asc")]
DEFAULT_SPAN = dt.timedelta(days=365)


def default_end(prices: DataFrame) -> dt.datetime:
    """One hour after the newest record.

    The bound is one scalar; bringing it to the driver turns it into a literal
    that the Parquet scan can use for row-group pruning.
    """
    newest = prices.agg(F.max("TimeUTC")).first()[0]
    return dt.datetime(1970, 1, 1) if newest is None else newest + dt.timedelta(hours=1)


def price_slice(prices: DataFrame, start: dt.datetime | None = None,
                end: dt.datetime | None = None, zones: Sequence[str] = (),
                columns: Sequence[str] | None = None) -> DataFrame:
    """Records with ``start <= TimeUTC < end`` in the listed zones (empty: all),
    projected to ``columns`` plus PriceArea and TimeUTC; an unknown column raises.

    Without ``start`` the range is the year before ``end``."""
    end = default_end(prices) if end is None else end
    start = end - DEFAULT_SPAN if start is None else start
    cond = (F.col("TimeUTC") >= F.lit(start).cast("timestamp_ntz")) & \
           (F.col("TimeUTC") < F.lit(end).cast("timestamp_ntz"))
    codes = sorted({"".join(z.split()).upper() for z in zones})
    if codes:
        cond = cond & normalize_zone("PriceArea").isin(codes)
    wanted = PRICE_VALUE_COLUMNS if columns is None else columns
    unknown = sorted(set(wanted) - set(prices.columns))
    if unknown:
        raise ValueError(f"no such price columns: {', '.join(unknown)}")
    return prices.where(cond).select(*dict.fromkeys(["PriceArea", "TimeUTC", *wanted]))


def _order(sort: Sequence[tuple[str, str]]) -> list[Column]:
    cols, seen = [], set()
    for name, direction in [*sort, ("PriceArea", "asc"), ("TimeUTC", "asc")]:
        if name in seen:
            continue
        seen.add(name)
        c = F.col(name)
        cols.append(c.desc_nulls_last() if direction.lower().startswith("d") else c.asc_nulls_last())
    return cols


def sorted_page(prices: DataFrame, sort: Sequence[tuple[str, str]] = DEFAULT_SORT,
                offset: int = 0, limit: int = 100) -> DataFrame:
    """Rows ``offset + 1 .. offset + limit`` of a total order, with their ``position``.

    The top ``offset + limit`` rows are found with a distributed top-k (each
    task keeps its best rows); only that bounded set is numbered.
    """
    order = _order(sort)
    top = prices.orderBy(*order).limit(offset + limit)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return (numbered.where(F.col("position") > offset)
            .select("position", "PriceArea", "TimeUTC", "TimeDK", "DayAheadPriceEUR",
                    "DayAheadPriceDKK"))
