-- Logistic load shift over every common date of price and consumption, per set of assumptions.
WITH cadence AS (
    SELECT PriceArea, Date, count(*) AS n, sum(ConsumptionkWh) AS total,
           first(ConsumptionkWh ORDER BY TimeUTC, ConsumptionkWh) AS first_value
    FROM clean_consumption GROUP BY 1, 2
), days AS (
    SELECT p.PriceArea, p.Date, p.AvgPriceDKK AS price, greatest(200.0, p.AvgPriceDKK) AS forecast,
           CASE WHEN m.median_n > 1 THEN c.total ELSE c.first_value END / 1000.0 AS system,
           row_number() OVER (PARTITION BY p.PriceArea ORDER BY p.Date) AS i
    FROM daily_mean_price p JOIN cadence c USING (PriceArea, Date)
    JOIN (SELECT PriceArea, median(n) AS median_n FROM cadence GROUP BY 1) m USING (PriceArea)
), scenarios(scenario, ahead, responsive, midpoint, flexible_share) AS (
    VALUES ('base', 5, 0.33, 0.60, 0.23), ('next_day', 1, 0.33, 0.60, 0.23), ('all_respond', 5, 1.0, 0.60, 0.23),
           ('early_response', 5, 0.33, 0.30, 0.23), ('more_flexible', 5, 0.33, 0.60, 0.46)
), best AS (
    SELECT s.scenario, d.PriceArea, d.i, arg_min(t.i, struct_pack(f := t.forecast, i := t.i)) AS target,
           (any_value(d.price) - min(t.forecast)) / 1000.0 AS spread
    FROM scenarios s, days d JOIN days t ON t.PriceArea = d.PriceArea
    WHERE t.i BETWEEN d.i + 1 AND d.i + s.ahead GROUP BY 1, 2, 3
), moved AS (
    SELECT b.scenario, b.PriceArea, b.i, b.target,
           CASE WHEN b.spread > 0 THEN s.flexible_share * 0.35 * d.system * s.responsive * 0.70
                                       / (1 + exp(-4.0 * (b.spread - s.midpoint))) ELSE 0.0 END AS mwh
    FROM best b JOIN scenarios s USING (scenario) JOIN days d USING (PriceArea, i)
), shifted AS (
    SELECT s.scenario, d.*, coalesce(o.mwh, 0) AS out_mwh, coalesce(r.mwh, 0) AS in_mwh
    FROM scenarios s CROSS JOIN days d
    LEFT JOIN moved o ON (o.scenario, o.PriceArea, o.i) = (s.scenario, d.PriceArea, d.i)
    LEFT JOIN (SELECT scenario, PriceArea, target, sum(mwh) AS mwh FROM moved GROUP BY 1, 2, 3) r
           ON (r.scenario, r.PriceArea, r.target) = (s.scenario, d.PriceArea, d.i)
)
SELECT PriceArea, scenario, 'logistic' AS model, count(*) AS days, avg(price) AS avg_price_dkk_per_mwh,
       sum(out_mwh) AS shifted_energy_mwh, max(system) AS baseline_peak_daily_mwh,
       max(system - out_mwh + in_mwh) AS shifted_peak_daily_mwh,
       max(system) - max(system - out_mwh + in_mwh) AS peak_reduction_daily_mwh,
       sum((out_mwh - in_mwh) * price) AS residential_cost_savings_dkk,
       CASE WHEN sum(0.35 * system * price) > 0
            THEN sum((out_mwh - in_mwh) * price) / sum(0.35 * system * price) ELSE 0.0 END AS residential_cost_savings_pct
FROM shifted GROUP BY 1, 2
