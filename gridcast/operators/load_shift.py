"""Load shifting: move flexible household energy to the cheapest coming day.

Each day's shift reads only baseline values, so the whole analysis is one
windowed look-ahead (the cheapest of the next few days), one
aggregation of what each target day receives, and one summary aggregation.
Input rows: ``(PriceArea, Date, day_index, PriceDKK, SystemMWh)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FORECAST_FLOOR = 200.0
MODELS = ["threshold", "logistic", "elasticity"]


@dataclass(frozen=True)
class Scenario:
    """Assumptions on households and how they answer to a spread (in DKK/kWh)."""

    name: str
    model: str = "logistic"
    lookahead_days: int = 5
    household_share: float = 0.35       # of all energy
    flexible_share: float = 0.23        # of household energy
    responsive_share: float = 0.33      # of households that answer at all
    movable_fraction: float = 0.70      # of flexible energy that can move on one day
    threshold: float = 0.30             # threshold response: nothing up to here,
    full_response: float = 1.20         # everything from here on
    midpoint: float = 0.60              # logistic response
    steepness: float = 4.0
    elasticity: float = 0.026           # elasticity response: slope per DKK/kWh,
    not_shed_share: float = 0.80        # and the part of it that moves instead of going away

    def __post_init__(self):
        if self.model not in MODELS:
            raise ValueError(f"unknown response model {self.model!r}")
        if self.lookahead_days < 1:
            raise ValueError("a load shift looks ahead one day at least")


SENSITIVITY = [
    Scenario("base"), Scenario("next_day", lookahead_days=1), Scenario("all_respond", responsive_share=1.0),
    Scenario("early_response", midpoint=0.30), Scenario("more_flexible", flexible_share=0.46),
]


def response_share(p: Column, s: Column) -> Column:
    """Share of flexible energy that scenario ``p`` moves for a positive spread ``s``."""
    most = p["responsive_share"] * p["movable_fraction"]
    threshold = F.when(s <= p["threshold"], F.lit(0.0)).otherwise(
        most * F.least(F.lit(1.0), (s - p["threshold"]) / (p["full_response"] - p["threshold"])))
    logistic = most / (1 + F.exp(-p["steepness"] * (s - p["midpoint"])))
    elastic = F.least(p["elasticity"] * F.greatest(s, F.lit(0.0)) * p["not_shed_share"],
                      p["flexible_share"] * p["movable_fraction"])
    return F.when(p["model"] == "threshold", threshold).when(p["model"] == "logistic", logistic).otherwise(elastic)


def align_daily(daily_price: DataFrame, daily_system: DataFrame, n_days: int | None = 60) -> DataFrame:
    """Inner join of each zone's last ``n_days`` daily prices (None: all) and system totals
    on date, numbered 0, 1, ... by date."""
    if n_days is not None:
        w = Window.partitionBy("PriceArea").orderBy(F.col("Date").desc())
        daily_price = daily_price.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n_days)
    price = (daily_price
             .select("PriceArea", "Date", F.col("AvgPriceDKK").alias("PriceDKK")))
    joined = price.join(daily_system.select("PriceArea", "Date", "SystemMWh"), ["PriceArea", "Date"])
    order = Window.partitionBy("PriceArea").orderBy("Date")
    return (joined.withColumn("day_index", (F.row_number().over(order) - 1).cast("int"))
            .select("PriceArea", "Date", "day_index", "PriceDKK", "SystemMWh"))


def shift_scenarios(days: DataFrame, scenarios: Sequence[Scenario], forecast_floor: float = FORECAST_FLOOR) -> DataFrame:
    """Day-by-day energy moved to the cheapest coming day, under each scenario.

    The forecast is ``max(forecast_floor, price)`` (perfect foresight). Energy
    received is never moved again, so totals are conserved. Each look-ahead is
    worked out once; a generator then fans the days out per ``scenario``.
    """
    order = Window.partitionBy("PriceArea").orderBy("day_index")
    t = days.withColumns({
        "price": F.col("PriceDKK"), "system": F.col("SystemMWh"),
        "forecast": F.greatest(F.lit(forecast_floor), F.col("PriceDKK"))})
    spans = sorted({p.lookahead_days for p in scenarios})
    t = t.withColumns({f"_best_{n}": F.min(F.struct("forecast", "day_index")).over(order.rowsBetween(1, n)) for n in spans})
    options = [F.struct(*[F.lit(value).alias(name) for name, value in asdict(p).items()],
                        F.col(f"_best_{p.lookahead_days}").alias("best")) for p in scenarios]
    t = t.withColumn("_p", F.explode(F.array(*options)))
    spread = F.when(F.col("_p.best").isNull(), F.lit(0.0)).otherwise((F.col("price") - F.col("_p.best.forecast")) / 1000.0)
    household = F.col("_p.household_share") * F.col("system")
    t = t.withColumns({
        "scenario": F.col("_p.name"), "model": F.col("_p.model"), "spread": spread, "household": household,
        "target": F.coalesce(F.col("_p.best.day_index"), F.lit(-1)).cast("int"),
        "flexible": F.col("_p.flexible_share") * household})
    t = t.withColumn("out", F.when(F.col("spread") > 0, F.col("flexible") * response_share(F.col("_p"), F.col("spread")))
                     .otherwise(F.lit(0.0)))
    received = (t.where(F.col("target") >= 0)
                .groupBy("PriceArea", "scenario", F.col("target").alias("day_index"))
                .agg(F.sum("out").alias("in_")))
    j = t.join(received, ["PriceArea", "scenario", "day_index"], "left").withColumn(
        "in_", F.coalesce("in_", F.lit(0.0)))
    shifted_h = F.col("household") - F.col("out") + F.col("in_")
    return j.select(
        "PriceArea", F.col("Date").alias("date"), "day_index",
        F.col("price").alias("price_today_dkk_per_mwh"),
        F.col("forecast").alias("forecast_price_dkk_per_mwh"),
        F.col("system").alias("system_daily_energy_baseline_mwh"),
        F.col("household").alias("household_daily_energy_baseline_mwh"),
        shifted_h.alias("household_daily_energy_shifted_mwh"),
        (F.col("system") - F.col("household") + shifted_h).alias("system_daily_energy_shifted_mwh"),
        F.col("flexible").alias("flexible_daily_energy_mwh"),
        F.col("out").alias("shifted_out_mwh"), F.col("in_").alias("shifted_in_mwh"),
        F.col("spread").alias("best_spread_dkk_per_kwh"),
        F.col("target").alias("chosen_target_day_index"), "scenario", "model")


def shift_daily(days: DataFrame, model: str = "logistic") -> DataFrame:
    """Day-by-day energy moved under one response model with its default assumptions."""
    return shift_scenarios(days, [Scenario(model, model)]).drop("scenario", "model")


def shift_impact(daily: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per-zone summary: energy moved, peak change and household savings at realised prices."""
    keys = ["PriceArea", *(by or [])]
    p = F.col("price_today_dkk_per_mwh")
    base_cost = F.sum(F.col("household_daily_energy_baseline_mwh") * p)
    new_cost = F.sum(F.col("household_daily_energy_shifted_mwh") * p)
    agg = daily.groupBy(*keys).agg(
        F.count("*").alias("days"), F.avg(p).alias("avg_price_dkk_per_mwh"),
        F.sum("shifted_out_mwh").alias("shifted_energy_mwh"),
        F.max("system_daily_energy_baseline_mwh").alias("baseline_peak_daily_mwh"),
        F.max("system_daily_energy_shifted_mwh").alias("shifted_peak_daily_mwh"),
        base_cost.alias("_base_cost"), new_cost.alias("_new_cost"))
    savings = F.col("_base_cost") - F.col("_new_cost")
    return agg.select(
        *keys, "days", "avg_price_dkk_per_mwh", "shifted_energy_mwh", "baseline_peak_daily_mwh",
        "shifted_peak_daily_mwh",
        (F.col("baseline_peak_daily_mwh") - F.col("shifted_peak_daily_mwh"))
        .alias("peak_reduction_daily_mwh"),
        savings.alias("residential_cost_savings_dkk"),
        F.when(F.col("_base_cost") > 0, savings / F.col("_base_cost")).otherwise(F.lit(0.0))
        .alias("residential_cost_savings_pct"))


def compare_scenarios(days: DataFrame, scenarios: Sequence[Scenario]) -> DataFrame:
    """Impact per zone under each scenario, whose name and model become columns."""
    return shift_impact(shift_scenarios(days, scenarios), by=["scenario", "model"])
