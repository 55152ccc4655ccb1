WITH cells AS (
    UNPIVOT (SELECT DISTINCT * FROM weather_forecasts)
    ON COLUMNS('^(wind_speed_10m|wind_direction_10m|wind_speed_120m|wind_direction_120m|shortwave_radiation|cloud_cover|temperature_2m|pressure_msl)(_previous_day[1-5])?$')
    INTO NAME col VALUE value
)
SELECT region, TimeDK, TimezoneAbbreviation,
       regexp_replace(col, '_previous_day[1-5]$', '') AS forecast_variable,
       CAST(CASE WHEN col LIKE '%_previous_day_' THEN right(col, 1) ELSE '0' END AS INTEGER) AS lead_days,
       CAST(CASE WHEN col LIKE '%_previous_day_' THEN right(col, 1) ELSE '0' END AS INTEGER) * 24
           AS horizon_hours,
       value
FROM cells
