SELECT PriceArea, Date AS date, day_index, price AS price_today_dkk_per_mwh,
       forecast AS forecast_price_dkk_per_mwh, system AS system_daily_energy_baseline_mwh,
       household AS household_daily_energy_baseline_mwh,
       household_shifted AS household_daily_energy_shifted_mwh,
       system - household + household_shifted AS system_daily_energy_shifted_mwh,
       flexible AS flexible_daily_energy_mwh, out_mwh AS shifted_out_mwh, in_mwh AS shifted_in_mwh,
       spread AS best_spread_dkk_per_kwh, CAST(target AS INTEGER) AS chosen_target_day_index
FROM shift_by_model WHERE model = 'logistic'
