WITH a AS (
    SELECT PriceArea, model, count(*) AS days, avg(price) AS avg_price_dkk_per_mwh,
           sum(out_mwh) AS shifted_energy_mwh, max(system) AS baseline_peak_daily_mwh,
           max(system - household + household_shifted) AS shifted_peak_daily_mwh,
           sum(household * price) AS base_cost, sum(household_shifted * price) AS new_cost
    FROM shift_by_model GROUP BY 1, 2
)
SELECT PriceArea, model, days, avg_price_dkk_per_mwh, shifted_energy_mwh, baseline_peak_daily_mwh,
       shifted_peak_daily_mwh, baseline_peak_daily_mwh - shifted_peak_daily_mwh AS peak_reduction_daily_mwh,
       base_cost - new_cost AS residential_cost_savings_dkk,
       CASE WHEN base_cost > 0 THEN (base_cost - new_cost) / base_cost ELSE 0.0 END
           AS residential_cost_savings_pct
FROM a
