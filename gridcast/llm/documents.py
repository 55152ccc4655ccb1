"""Reading the document tables and splitting texts into words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are runs of anything but ASCII white space.
WORD_GAP = r"[\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


# Rows of a few numbers each that are still broadcast: some 20 MB at most.
BROADCAST_ROWS = 300_000


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Store a table of narrow rows and mark it for broadcast if its counted size allows it.

    Beyond the bound Spark shuffles both sides of the join instead.
    """
    keys = keys.checkpoint()
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys
