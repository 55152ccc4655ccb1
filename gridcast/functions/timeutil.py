"""Time expressions on ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_TZ = "Europe/Copenhagen"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def hour_floor(col: str | Column) -> Column:
    """Truncate to the hour, staying ``timestamp_ntz`` (``date_trunc`` would return a zoned value)."""
    c = _c(col)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c),
                                F.lit(0), F.lit(0))


def month_start(col: str | Column) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    c = _c(col)
    return F.make_date(F.year(c), F.month(c), F.lit(1))


def utc_to_local(col: str | Column, tz: str = LOCAL_TZ) -> Column:
    """Wall-clock time in ``tz`` of a UTC ``timestamp_ntz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), _c(col))


def add_hours(col: str | Column, hours: int | Column) -> Column:
    """``ts + hours`` for a ``timestamp_ntz``."""
    h = F.lit(hours) if isinstance(hours, int) else hours
    return F.timestamp_add("HOUR", h, _c(col))


# ISO date and time, then the offset from UTC, if any.
_ISO = r"^\s*(\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:[.]\d{1,6})?)?)?)\s*(Z|[+-]\d\d(?::?\d\d)?)?\s*$"


def parse_ntz(col: str | Column) -> Column:
    """ISO text without zone (``2025-10-22T02:00[:00]``) to ``timestamp_ntz``.

    Anything else gives null, text with an offset too: it means another time.
    """
    c = _c(col)
    return F.when(F.regexp_extract(c, _ISO, 2) == "", F.regexp_extract(c, _ISO, 1).try_cast("timestamp_ntz"))


def parse_zoned(col: str | Column) -> Column:
    """ISO text with an offset (``2025-10-26T02:00+01:00``) to its UTC time; all other text gives null."""
    c = _c(col)
    offset = F.regexp_replace(F.regexp_extract(c, _ISO, 2), ":", "")
    minutes = F.coalesce(F.substring(offset, 2, 2).try_cast("int"), F.lit(0)) * 60 + F.coalesce(
        F.substring(offset, 4, 2).try_cast("int"), F.lit(0))
    ahead = F.when(offset.startswith("-"), -minutes).otherwise(minutes)
    return F.when(offset != "", F.timestamp_add("MINUTE", -ahead, F.regexp_extract(c, _ISO, 1).try_cast("timestamp_ntz")))


def local_to_utc(col: str | Column, tz: str = LOCAL_TZ) -> Column:
    """UTC time of a wall-clock time in ``tz``; null where the clocks skip or repeat it."""
    c = _c(col)
    utc = F.convert_timezone(F.lit(tz), F.lit("UTC"), c)
    unique = (utc_to_local(utc, tz) == c) & (utc_to_local(add_hours(utc, -1), tz) != c) & (utc_to_local(add_hours(utc, 1), tz) != c)
    return F.when(unique, utc)
