"""Day-ahead price files in CSV form, whose headers and time notation differ by source."""

from __future__ import annotations

import csv
from collections import defaultdict
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.timeutil import LOCAL_TZ, local_to_utc, parse_ntz, parse_zoned, utc_to_local
from gridcast.sources.columns import bind_columns
from gridcast.sources.feeds import to_number

# Names under which sources deliver each column of the price table, the preferred one first.
PRICE_FILE_COLUMNS = {
    "PriceArea": ["PriceArea"],
    "TimeUTC": ["TimeUTC", "HourUTC"],
    "TimeDK": ["TimeDK", "HourDK"],
    "DayAheadPriceEUR": ["DayAheadPriceEUR", "SpotPriceEUR"],
    "DayAheadPriceDKK": ["DayAheadPriceDKK", "SpotPriceDKK"],
    "FetchedUTC": ["FetchedUTC"],
}
# A file is of use only if it has one column of each group.
REQUIRED = {
    "no_zone_column": ["PriceArea"],
    "no_time_column": ["TimeUTC", "TimeDK"],
    "no_price_column": ["DayAheadPriceEUR", "DayAheadPriceDKK"],
}


def files_by_header(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The files of ``folder`` by their header line. Only these lines and the file names reach the driver."""
    lines = (spark.read.text(folder)
             .select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"),
                     F.monotonically_increasing_id().alias("line"))
             .where("start = 0"))
    first = lines.groupBy("path").agg(F.min_by("value", "line").alias("header"))
    found = defaultdict(list)
    for row in first.toLocalIterator():
        found[row.header].append(unquote(row.path))
    return found


def read_price_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """CSV price files -> (rows as text, files set aside).

    Every file has its own header. Rows carry the roles of ``PRICE_FILE_COLUMNS``
    and ``source_file``; a column that a file lacks is null. Files without a zone,
    time or price column under any known name are returned with the ``reason``.
    """
    parts = [spark.createDataFrame([], ", ".join(f"{c} string" for c in [*PRICE_FILE_COLUMNS, "source_file"]))]
    rejected: list[tuple[str, str]] = []
    for header, paths in files_by_header(spark, folder).items():
        names = next(csv.reader([header]), [])
        bound = bind_columns(names, PRICE_FILE_COLUMNS)
        lacking = [reason for reason, roles in REQUIRED.items() if not any(role in bound for role in roles)]
        if lacking:
            rejected += [(path, lacking[0]) for path in paths]
            continue
        rows = spark.read.schema(", ".join(f"c{i} string" for i in range(len(names)))).option("header", True).csv(paths)
        parts.append(rows.select(
            *[(F.col(f"c{bound[role]}") if role in bound else F.lit(None).cast("string")).alias(role)
              for role in PRICE_FILE_COLUMNS], F.col("_metadata.file_path").alias("source_file")))
    return reduce(DataFrame.unionByName, parts), spark.createDataFrame(rejected, "source_file string, reason string")


def type_price_rows(rows: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Text rows -> typed price records; ``TimeUTC`` is null where no time can be read.

    The UTC time counts, then local time with its offset, then local time
    without one, unless the clocks make that ambiguous. ``TimeDK`` always follows
    from ``TimeUTC``.
    """
    def instant(text: str):
        return F.coalesce(parse_zoned(text), parse_ntz(text))

    utc = F.coalesce(instant("TimeUTC"), parse_zoned("TimeDK"), local_to_utc(parse_ntz("TimeDK"), tz))
    return (rows.withColumn("_utc", utc)
            .select("PriceArea", F.col("_utc").alias("TimeUTC"), utc_to_local("_utc", tz).alias("TimeDK"),
                    to_number(F.col("DayAheadPriceEUR")).alias("DayAheadPriceEUR"),
                    to_number(F.col("DayAheadPriceDKK")).alias("DayAheadPriceDKK"),
                    instant("FetchedUTC").alias("FetchedUTC"), "source_file"))
