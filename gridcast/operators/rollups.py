"""Daily and latest-day rollups of clean prices, supply and consumption.

All are hash aggregations (partial + final) keyed by zone and date; the few
"latest" lookups aggregate a per-zone maximum first and join it back, which
keeps the work map-side instead of sorting whole series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.timeutil import hour_floor, month_start

SUPPLY_TYPES = {"Solar": "Solar", "Onshore Wind": "OnshoreWind", "Offshore Wind": "OffshoreWind"}


def _priced(prices: DataFrame) -> DataFrame:
    return prices.where(F.col("DayAheadPriceDKK").isNotNull())


def daily_mean_price(prices: DataFrame) -> DataFrame:
    """Unweighted mean DKK price per zone and local date (every record counts once)."""
    return (_priced(prices)
            .groupBy("PriceArea", F.to_date("TimeDK").alias("Date"))
            .agg(F.avg("DayAheadPriceDKK").alias("AvgPriceDKK"),
                 F.count("DayAheadPriceDKK").alias("n_prices")))


def _latest_day_rows(prices: DataFrame) -> DataFrame:
    """Priced rows on each zone's latest local date (decided by the data, not the clock)."""
    priced = _priced(prices).withColumn("Date", F.to_date("TimeDK"))
    latest = priced.groupBy("PriceArea").agg(F.max("Date").alias("Date"))
    return priced.join(latest, ["PriceArea", "Date"], "left_semi")


def latest_day_hourly(prices: DataFrame) -> DataFrame:
    """Mean price per local hour of each zone's latest day (quarter-hours resampled)."""
    rows = _latest_day_rows(prices)
    hourly = (rows.groupBy("PriceArea", "Date", F.hour("TimeDK").alias("hour"))
              .agg(F.avg("DayAheadPriceDKK").alias("AvgPriceDKK")))
    return hourly.select(
        "PriceArea",
        F.make_timestamp_ntz(F.year("Date"), F.month("Date"), F.dayofmonth("Date"),
                             F.col("hour"), F.lit(0), F.lit(0)).alias("HourDK"),
        "AvgPriceDKK")


def latest_day_stats(prices: DataFrame) -> DataFrame:
    """Mean, min, max and the newest price of each zone's latest day."""
    newest = F.max(F.struct("TimeDK", "TimeUTC", "DayAheadPriceDKK")).alias("_n")
    return (_latest_day_rows(prices).groupBy("PriceArea", "Date")
            .agg(F.avg("DayAheadPriceDKK").alias("AvgPriceDKK"),
                 F.min("DayAheadPriceDKK").alias("MinPriceDKK"),
                 F.max("DayAheadPriceDKK").alias("MaxPriceDKK"), newest)
            .select("PriceArea", "Date", "AvgPriceDKK", "MinPriceDKK", "MaxPriceDKK",
                    F.col("_n.TimeDK").alias("LatestTimeDK"),
                    F.col("_n.DayAheadPriceDKK").alias("CurrentPriceDKK")))


def current_price(prices: DataFrame) -> DataFrame:
    """The newest priced record per zone."""
    newest = F.max(F.struct("TimeUTC", "TimeDK", "DayAheadPriceDKK")).alias("_n")
    return (_priced(prices).groupBy("PriceArea").agg(newest)
            .select("PriceArea", F.col("_n.TimeUTC").alias("TimeUTC"),
                    F.col("_n.TimeDK").alias("TimeDK"),
                    F.col("_n.DayAheadPriceDKK").alias("CurrentPriceDKK")))


def daily_supply_pivot(supply: DataFrame) -> DataFrame:
    """Daily mean output per zone for solar, onshore and offshore wind, plus their total
    (null parts count as 0, so the total is never null)."""
    rows = supply.where(F.col("ForecastType").isin(list(SUPPLY_TYPES)))
    means = [F.avg(F.when(F.col("ForecastType") == t, F.col("SupplyMWh"))).alias(name)
             for t, name in SUPPLY_TYPES.items()]
    total = sum((F.coalesce(F.col(n), F.lit(0.0)) for n in SUPPLY_TYPES.values()), F.lit(0.0))
    return (rows.groupBy("PriceArea", F.to_date("HourDK").alias("Date")).agg(*means)
            .withColumn("TotalRenewables", total))


def daily_consumption(consumption: DataFrame) -> DataFrame:
    """Daily total, mean per reading, and reading count per zone."""
    return (consumption.groupBy("PriceArea", "Date")
            .agg(F.sum("ConsumptionkWh").alias("TotalConsumptionkWh"),
                 F.avg("ConsumptionkWh").alias("AvgConsumptionkWh"),
                 F.count("ConsumptionkWh").alias("n_readings")))


def daily_system_consumption(consumption: DataFrame, n_days: int | None = 60
                             ) -> tuple[DataFrame, DataFrame]:
    """Last ``n_days`` daily system totals (MWh) per zone -> (rows, errors).

    With more than one reading per day on median the day's value is the sum;
    for daily cadence it is the day's earliest reading. Zones with fewer than
    ``n_days`` dates give no rows and one error row each; None takes every date.
    """
    first = F.min(F.struct("TimeUTC", "ConsumptionkWh")).getField("ConsumptionkWh")
    days = (consumption.where(F.col("ConsumptionkWh").isNotNull())
            .groupBy("PriceArea", "Date")
            .agg(F.count("*").alias("n"), F.sum("ConsumptionkWh").alias("total"),
                 first.alias("first")))
    zones = days.groupBy("PriceArea").agg(
        F.percentile("n", 0.5).alias("median_n"), F.count("*").alias("n_dates"))
    w = Window.partitionBy("PriceArea").orderBy(F.col("Date").desc())
    value = F.when(F.col("median_n") > 1, F.col("total")).otherwise(F.col("first"))
    rows = days.join(zones if n_days is None else zones.where(F.col("n_dates") >= n_days), "PriceArea")
    if n_days is not None:
        rows = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n_days)
    rows = (rows
            .select("PriceArea", "Date", (value / 1000.0).alias("SystemMWh")))
    errors = (zones.where(F.col("n_dates") < (n_days or 0))
              .select("PriceArea", "n_dates",
                      F.format_string("zone %s has %d daily values, %d needed",
                                      F.col("PriceArea"), F.col("n_dates"),
                                      F.lit(n_days or 0)).alias("error")))
    return rows, errors


def consumption_cost_by_company(consumption: DataFrame, grid: DataFrame) -> DataFrame:
    """Monthly energy, cost and average price paid per grid company.

    Readings take the price of their zone and hour; where the price grid has none
    or only one carried forward, they count as unpriced. They are summed per
    company, zone and hour before they meet the prices, which keeps a dominant
    company small.
    """
    hourly = (consumption.groupBy("GridCompanyName", F.trunc("Date", "month").alias("month"), "PriceArea",
                                  hour_floor("TimeUTC").alias("HourUTC"))
              .agg(F.count("*").alias("n"), (F.sum("ConsumptionkWh") / 1000).alias("mwh")))
    prices = grid.where("NOT filled").select("PriceArea", "HourUTC", "PriceDKK")
    priced = F.col("PriceDKK").isNotNull()
    zero = F.lit(0.0)
    return (hourly.join(prices, ["PriceArea", "HourUTC"], "left").groupBy("GridCompanyName", "month")
            .agg(F.sum(F.when(priced, F.col("n")).otherwise(0)).alias("n_priced"),
                 F.sum(F.when(priced, 0).otherwise(F.col("n"))).alias("n_unpriced"),
                 F.sum(F.when(priced, F.col("mwh")).otherwise(zero)).alias("energy_mwh"),
                 F.sum(F.when(priced, F.col("mwh") * F.col("PriceDKK")).otherwise(zero)).alias("cost_dkk"))
            .withColumn("avg_price_dkk_per_mwh",
                        F.when(F.col("energy_mwh") != 0, F.col("cost_dkk") / F.col("energy_mwh"))))


def consumption_by_company_daily(consumption: DataFrame) -> DataFrame:
    """Daily consumption per grid company with its peak hour.

    Two-level aggregation: readings are first combined per company, date and
    hour (map-side partial aggregation shrinks a dominant company to one row
    per hour before any shuffle), then per company and date.
    """
    hourly = (consumption.groupBy("GridCompanyName", "Date", "TimeUTC")
              .agg(F.sum("ConsumptionkWh").alias("hour_total"), F.count("*").alias("n")))
    peak = F.min(F.struct((-F.col("hour_total")).alias("neg"), F.col("TimeUTC")))
    daily = (hourly.groupBy("GridCompanyName", "Date")
             .agg(F.sum("hour_total").alias("TotalConsumptionkWh"),
                  F.sum("n").alias("n_readings"),
                  peak.getField("TimeUTC").alias("PeakHourUTC")))
    areas = (consumption.select("GridCompanyName", "Date", "GridArea").distinct()
             .groupBy("GridCompanyName", "Date").agg(F.count("*").alias("n_grid_areas")))
    return daily.join(areas, ["GridCompanyName", "Date"]).select(
        "GridCompanyName", "Date", "TotalConsumptionkWh", "n_grid_areas", "n_readings",
        "PeakHourUTC")


def daily_market_table(daily_price: DataFrame, daily_supply: DataFrame,
                       daily_cons: DataFrame) -> DataFrame:
    """Full outer join of the daily price, supply and consumption tables."""
    p = daily_price.select("PriceArea", "Date", "AvgPriceDKK")
    s = daily_supply.select("PriceArea", "Date", "Solar", "OnshoreWind", "OffshoreWind",
                            "TotalRenewables")
    c = daily_cons.select("PriceArea", "Date", "TotalConsumptionkWh", "AvgConsumptionkWh")
    return p.join(s, ["PriceArea", "Date"], "full").join(c, ["PriceArea", "Date"], "full")


def approx_price_percentiles(grid: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate monthly price percentiles of observed (unfilled) hours per zone.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    n / accuracy), so memory does not grow with the history.
    """
    probs = [0.1, 0.3, 0.5, 0.7, 0.9]
    q = F.percentile_approx("PriceDKK", probs, accuracy).alias("_q")
    return (grid.where(~F.col("filled"))
            .groupBy("PriceArea", month_start("HourDK").alias("month"))
            .agg(F.count("*").alias("n"), q)
            .select("PriceArea", "month", "n",
                    *[F.col("_q")[i].alias(f"p{int(p * 100):02d}") for i, p in enumerate(probs)]))
