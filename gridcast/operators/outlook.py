"""Daily outlook: recent trends, the five-day heuristic forecast, advice and context.

Every step works on daily rollups (one row per zone and date), so the data
here is small; the heavy lifting happened in the rollups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Heuristic outlook coefficients: pull toward today's level per step, and the
# weights of the renewable and consumption trends.
MEAN_REVERSION = 0.15
RENEWABLE_WEIGHT = 0.015
CONSUMPTION_WEIGHT = 0.0008
# DKK/MWh change that makes an outlook day "softening" or "rising".
REASON_BAND = 25.0
# Advice triggers on the day-1 delta and the mean delta (DKK/MWh).
DAY1_TRIGGER = 20.0
MEAN_TRIGGER = 15.0
TREND_ROWS = 7
TREND_EDGE = 3
CONTEXT_DAYS = 5
CONTEXT_LINES = 11


def _last_rows(df: DataFrame, n: int) -> DataFrame:
    """The ``n`` newest rows by Date per zone, with ``_rn`` 1 for the newest."""
    w = Window.partitionBy("PriceArea").orderBy(F.col("Date").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)


def series_trend(daily: DataFrame, value: str, name: str) -> DataFrame:
    """Mean of the last 3 minus the mean of the first 3 of the last 7 daily rows."""
    last = _last_rows(daily.select("PriceArea", "Date", value), TREND_ROWS)
    w = Window.partitionBy("PriceArea")
    last = last.withColumn("_cnt", F.count("*").over(w))
    late = F.avg(F.when(F.col("_rn") <= TREND_EDGE, F.col(value)))
    early = F.avg(F.when(F.col("_rn") > F.col("_cnt") - TREND_EDGE, F.col(value)))
    return last.groupBy("PriceArea").agg((late - early).alias(name))


def recent_trend(daily_price: DataFrame, daily_supply: DataFrame,
                 daily_cons: DataFrame) -> DataFrame:
    """Price, renewable and consumption trends per zone with daily prices (0 when undefined)."""
    zones = daily_price.select("PriceArea").distinct()
    out = zones
    for daily, value, name in [(daily_price, "AvgPriceDKK", "PriceTrend"),
                               (daily_supply, "TotalRenewables", "RenewableTrend"),
                               (daily_cons, "AvgConsumptionkWh", "ConsumptionTrend")]:
        out = out.join(series_trend(daily, value, name), "PriceArea", "left")
    return out.select("PriceArea", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c)
                                     for c in ("PriceTrend", "RenewableTrend", "ConsumptionTrend")])


def daily_outlook(daily_price: DataFrame, trends: DataFrame, horizon_days: int = 5) -> DataFrame:
    """Heuristic daily price outlook for the next ``horizon_days`` days per zone."""
    last = _last_rows(daily_price.select("PriceArea", "Date", "AvgPriceDKK"), TREND_ROWS)
    anchor = last.groupBy("PriceArea").agg(
        F.max("Date").alias("_latest"),
        F.max(F.when(F.col("_rn") == 1, F.col("AvgPriceDKK"))).alias("_today"),
        F.avg("AvgPriceDKK").alias("_base"))
    steps = anchor.join(trends, "PriceArea", "left").withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))))
    base, today, step = F.col("_base"), F.col("_today"), F.col("step")
    raw = (base + MEAN_REVERSION * step * (today - base)
           - RENEWABLE_WEIGHT * F.coalesce(F.col("RenewableTrend"), F.lit(0.0))
           + CONSUMPTION_WEIGHT * F.coalesce(F.col("ConsumptionTrend"), F.lit(0.0)))
    pred = F.greatest(F.lit(0.0), raw)
    out = steps.select("PriceArea", F.date_add("_latest", step).alias("Date"),
                       step.cast("int").alias("step"), pred.alias("PredictedAvgDKK"),
                       (pred - today).alias("DeltaVsToday"))
    reason = (F.when(F.col("DeltaVsToday") <= -REASON_BAND, "softening")
              .when(F.col("DeltaVsToday") >= REASON_BAND, "rising").otherwise("stable"))
    return out.withColumn("Reason", reason)


def outlook_advice(outlook: DataFrame, zones: DataFrame) -> DataFrame:
    """Front-load, wait or shift-within-the-day advice per zone of ``zones``."""
    agg = outlook.groupBy("PriceArea").agg(
        F.max(F.when(F.col("step") == 1, F.col("DeltaVsToday"))).alias("Day1Delta"),
        F.avg("DeltaVsToday").alias("AvgDelta"), F.count("*").alias("_n"))
    d1, avg = F.col("Day1Delta"), F.col("AvgDelta")
    has = F.col("_n").isNotNull()
    front = (d1 > DAY1_TRIGGER) | (avg > MEAN_TRIGGER)
    wait = (d1 < -DAY1_TRIGGER) | (avg < -MEAN_TRIGGER)
    advice = (F.when(~has, "none").when(front, "front_load").when(wait, "wait")
              .otherwise("shift_hourly"))
    style = (F.when(~has, "recommend-neutral").when(front, "recommend-warn")
             .when(wait, "recommend-good").otherwise("recommend-neutral"))
    return (zones.select("PriceArea").distinct().join(agg, "PriceArea", "left")
            .select("PriceArea", "Day1Delta", "AvgDelta", advice.alias("Advice"),
                    style.alias("Style")))


def daily_market_context(daily_price: DataFrame, daily_supply: DataFrame,
                         daily_cons: DataFrame, days: int = CONTEXT_DAYS) -> DataFrame:
    """Daily rows within ``days`` of each zone's anchor (its latest priced date)."""
    anchors = daily_price.groupBy("PriceArea").agg(F.max("Date").alias("_anchor"))
    keys = (daily_price.select("PriceArea", "Date")
            .unionByName(daily_supply.select("PriceArea", "Date"))
            .unionByName(daily_cons.select("PriceArea", "Date")))
    near = (keys.join(F.broadcast(anchors), "PriceArea")
            .where(F.col("Date").between(F.date_sub("_anchor", days), F.date_add("_anchor", days)))
            .select("PriceArea", "Date").distinct())
    return (near
            .join(daily_price.select("PriceArea", "Date", "AvgPriceDKK"), ["PriceArea", "Date"], "left")
            .join(daily_supply.select("PriceArea", "Date", "Solar", "OnshoreWind", "OffshoreWind",
                                      "TotalRenewables"), ["PriceArea", "Date"], "left")
            .join(daily_cons.select("PriceArea", "Date", "TotalConsumptionkWh",
                                    "AvgConsumptionkWh"), ["PriceArea", "Date"], "left"))


def _lines(df: DataFrame, text, order: str = "Date", limit: int | None = None) -> DataFrame:
    """Per zone, an array of text lines sorted by ``order`` (at most ``limit``)."""
    lines = F.array_sort(F.collect_list(F.struct(F.col(order).alias("k"), text.alias("line"))))
    out = df.groupBy("PriceArea").agg(F.transform(lines, lambda s: s["line"]).alias("lines"))
    if limit is not None:
        out = out.withColumn("lines", F.slice("lines", 1, limit))
    return out


def context_briefs(outlook: DataFrame, context: DataFrame) -> DataFrame:
    """One plain-text brief per zone: outlook lines, then the context's recent
    daily price, supply and consumption (null supply parts are left out)."""
    day = F.date_format("Date", "yyyy-MM-dd")
    out_lines = _lines(outlook, F.format_string(
        "%s: predicted %.1f DKK/MWh (%+.1f vs today, %s)", day, F.col("PredictedAvgDKK"),
        F.col("DeltaVsToday"), F.col("Reason")))
    price_lines = _lines(context.where(F.col("AvgPriceDKK").isNotNull()), F.format_string(
        "%s: %.1f DKK/MWh", day, F.col("AvgPriceDKK")), limit=CONTEXT_LINES)
    parts = [F.when(F.col(c).isNotNull(), F.format_string(f"{label} %.1f MWh", F.col(c)))
             for c, label in [("Solar", "solar"), ("OnshoreWind", "onshore wind"),
                              ("OffshoreWind", "offshore wind"), ("TotalRenewables", "total")]]
    supply_lines = _lines(context.where(F.col("TotalRenewables").isNotNull()),
                          F.concat(day, F.lit(": "), F.concat_ws(", ", *parts)), limit=CONTEXT_LINES)
    cons_lines = _lines(context.where(F.col("TotalConsumptionkWh").isNotNull()), F.format_string(
        "%s: total %.0f kWh, mean %.1f kWh per reading", day, F.col("TotalConsumptionkWh"),
        F.col("AvgConsumptionkWh")), limit=CONTEXT_LINES)
    zones = outlook.select("PriceArea").distinct()

    def section(title: str, lines: DataFrame, name: str) -> DataFrame:
        return lines.select("PriceArea", F.col("lines").alias(name))

    joined = zones
    for title, lines, name in [("Outlook", out_lines, "_o"), ("Prices", price_lines, "_p"),
                               ("Supply", supply_lines, "_s"), ("Consumption", cons_lines, "_c")]:
        joined = joined.join(section(title, lines, name), "PriceArea", "left")

    def block(title: str, name: str):
        body = F.when(F.size(F.coalesce(F.col(name), F.array())) > 0,
                      F.array_join(F.col(name), "\n")).otherwise(F.lit("(no data)"))
        return F.concat(F.lit(title + ":\n"), body)

    brief = F.concat_ws("\n\n", block("Outlook", "_o"), block("Recent daily prices", "_p"),
                        block("Recent renewable supply", "_s"),
                        block("Recent consumption", "_c"))
    return joined.select("PriceArea", brief.alias("brief"),
                         F.size(F.coalesce("_o", F.array())).alias("n_outlook_lines"))


def price_history_with_outlook(daily_price: DataFrame, outlook: DataFrame,
                               history_days: int = 30) -> DataFrame:
    """The last ``history_days`` daily prices followed by the outlook, per zone."""
    hist = _last_rows(daily_price, history_days).select(
        "PriceArea", "Date", F.lit("history").alias("kind"), F.col("AvgPriceDKK").alias("PriceDKK"))
    ahead = outlook.select("PriceArea", "Date", F.lit("outlook").alias("kind"),
                           F.col("PredictedAvgDKK").alias("PriceDKK"))
    return hist.unionByName(ahead)


def dashboard_snapshot(current: DataFrame, stats: DataFrame, trends: DataFrame,
                       outlook: DataFrame, advice: DataFrame) -> DataFrame:
    """One dashboard row per zone with daily prices."""
    out_avg = outlook.groupBy("PriceArea").agg(F.avg("PredictedAvgDKK").alias("OutlookAvgDKK"))
    return (trends.select("PriceArea", "PriceTrend", "RenewableTrend", "ConsumptionTrend")
            .join(current.select("PriceArea", F.col("TimeDK").alias("LatestTimeDK"),
                                 "CurrentPriceDKK"), "PriceArea", "left")
            .join(stats.select("PriceArea", F.col("Date").alias("LatestDate"), "AvgPriceDKK",
                               "MinPriceDKK", "MaxPriceDKK"), "PriceArea", "left")
            .join(out_avg, "PriceArea", "left")
            .join(advice.select("PriceArea", "Advice", "Style"), "PriceArea", "left")
            .select("PriceArea", "LatestTimeDK", "CurrentPriceDKK", "LatestDate", "AvgPriceDKK",
                    "MinPriceDKK", "MaxPriceDKK", "PriceTrend", "RenewableTrend",
                    "ConsumptionTrend", "OutlookAvgDKK", "Advice", "Style"))
