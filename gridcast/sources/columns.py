"""Binding columns by name where sources name the same thing differently."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bind_columns(names: Sequence[str], candidates: Mapping[str, Sequence[str]]) -> dict[str, int]:
    """Position of the column that fills each role: its first candidate among ``names``.

    Case, surrounding white space and a byte order mark don't matter. Roles
    without a matching column are left out.
    """
    places: dict[str, int] = {}
    for place, name in enumerate(names):
        places.setdefault(name.strip("\ufeff \t\r\n").lower(), place)
    found = {role: next((places[n.lower()] for n in wanted if n.lower() in places), None)
             for role, wanted in candidates.items()}
    return {role: place for role, place in found.items() if place is not None}


def conform_columns(df: DataFrame, candidates: Mapping[str, Sequence[str]]) -> DataFrame:
    """``df`` with one column per role, named after it; null where no candidate is there."""
    bound = bind_columns(df.columns, candidates)
    return df.select(*[df[df.columns[bound[role]]].alias(role) if role in bound else F.lit(None).alias(role)
                       for role in candidates])
