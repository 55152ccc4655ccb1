-- Earlier runs (1-5 days) against observations; 120 m wind against 100 m; circular
-- error in [-180, 180) for directions.
WITH forecast_cells AS (
    SELECT region, TimeDK, forecast_variable, horizon_hours, value AS forecast_value
    FROM unpivot_weather_forecasts WHERE lead_days >= 1
), actual_cells AS (
    UNPIVOT (SELECT region, TimeDK, wind_speed_10m, wind_direction_10m, wind_speed_100m,
                    wind_direction_100m, shortwave_radiation, cloud_cover, temperature_2m,
                    pressure_msl FROM ingest_weather_actuals)
    ON COLUMNS(* EXCLUDE (region, TimeDK)) INTO NAME actual_variable VALUE actual_value
), paired AS (
    SELECT f.*, replace(f.forecast_variable, '120m', '100m') AS actual_variable FROM forecast_cells f
)
SELECT p.region, p.TimeDK, p.forecast_variable, p.actual_variable, p.horizon_hours,
       p.forecast_value, a.actual_value,
       CASE WHEN p.forecast_variable LIKE '%direction%'
            THEN (((p.forecast_value - a.actual_value + 180) % 360) + 360) % 360 - 180
            ELSE p.forecast_value - a.actual_value END AS error
FROM paired p JOIN actual_cells a USING (region, TimeDK, actual_variable)
