"""Text normalisation as JVM-side Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space class (spaces, tabs, no-break spaces, ...).
_WS = "(?U)\\s"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip(col: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` only removes spaces)."""
    return F.regexp_replace(_c(col), f"^{_WS}+|{_WS}+$", "")


def normalize_zone(col: str | Column) -> Column:
    """Price-zone code: all white space deleted, upper case (`` z0001\\t`` -> ``Z0001``)."""
    return F.upper(F.regexp_replace(_c(col), _WS, ""))


def nfc(col: str | Column) -> Column:
    """Unicode NFC composition, evaluated in the JVM through ICU (bundled with Spark)."""
    return F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"),
                           F.lit("compose"), _c(col), F.lit(False))


def normalize_company(col: str | Column) -> Column:
    """Grid-company name: NFC, stripped, inner white space runs collapsed, upper case."""
    return F.upper(F.trim(F.regexp_replace(nfc(col), f"{_WS}+", " ")))


def normalize_label(col: str | Column) -> Column:
    """Stripped label text (no case change)."""
    return strip(col)
