"""Key-wise "latest wins" reduction and dimension checks.

``latest_per_key`` keeps, per key, the row that is greatest by an ordered list
of columns. It is written as ``max(struct(order..., payload...))`` rather than
``row_number()`` over a window: a hash aggregate combines map-side before the
shuffle, so exact repeats and re-sent rows collapse early and a hot key does
not pile up its whole group in one sorted task. Struct comparison treats null
as the smallest value, which gives "nulls last" for descending tie-breaks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimension tables broadcast to every task must stay below this row count;
# above it the join falls back to a shuffle join.
MAX_BROADCAST_ROWS = 100_000


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   carry: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the greatest by ``order`` (ties resolved left to right).

    Returns ``keys`` plus the ``carry`` columns copied from the winning row.
    """
    # Columns of the order are carried once: buffers, sorts and shuffles hold every field of the struct.
    fields = [F.col(c) if isinstance(c, str) else c.alias(f"_o{i}") for i, c in enumerate(order)]
    fields += [F.col(c) for c in carry if c not in [o for o in order if isinstance(o, str)]]
    best = F.max(F.struct(*fields)).alias("_best")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in carry]))


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast-hint ``df`` only if it holds at most ``max_rows`` rows (checked with a
    bounded count); otherwise return it unhinted so the planner shuffles instead."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def split_known(df: DataFrame, dim: DataFrame, key: str, reason: str,
                dim_key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` occurs in ``dim`` and the rest.

    The rest is returned with a ``reason`` column, for the quarantine table.
    Null keys count as unknown.
    """
    codes = dim.select(F.col(dim_key or key).alias(key)).where(F.col(key).isNotNull()).distinct()
    codes = bounded_broadcast(codes)
    known = df.join(codes, key, "left_semi")
    unknown = df.join(codes, key, "left_anti").withColumn("reason", F.lit(reason))
    return known, unknown
