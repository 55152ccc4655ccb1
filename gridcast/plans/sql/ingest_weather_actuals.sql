-- Latest fetch wins per (region, TimeDK); history loses to any reply; CET beats CEST,
-- a later position beats an earlier one; then temperature, pressure (nulls last).
WITH candidates AS (
    SELECT region, TimeDK, wind_speed_10m, wind_direction_10m, wind_speed_100m, wind_direction_100m,
           shortwave_radiation, cloud_cover, temperature_2m, pressure_msl,
           CAST(NULL AS TIMESTAMP) AS FetchedUTC,
           CASE WHEN TimezoneAbbreviation = 'CET' THEN 1 ELSE 0 END AS hour_rank
    FROM weather_actuals
    UNION ALL
    SELECT region, TimeDK, wind_speed_10m, wind_direction_10m, wind_speed_100m, wind_direction_100m,
           shortwave_radiation, cloud_cover, temperature_2m, pressure_msl, FetchedUTC, position
    FROM flatten_weather_payloads
)
SELECT region, TimeDK, wind_speed_10m, wind_direction_10m, wind_speed_100m, wind_direction_100m,
       shortwave_radiation, cloud_cover, temperature_2m, pressure_msl
FROM (SELECT *, row_number() OVER (
          PARTITION BY region, TimeDK
          ORDER BY FetchedUTC DESC NULLS LAST, hour_rank DESC, temperature_2m DESC NULLS LAST,
                   pressure_msl DESC NULLS LAST, wind_speed_10m DESC NULLS LAST,
                   wind_direction_10m DESC NULLS LAST, wind_speed_100m DESC NULLS LAST,
                   wind_direction_100m DESC NULLS LAST, shortwave_radiation DESC NULLS LAST,
                   cloud_cover DESC NULLS LAST) AS rn
      FROM candidates
      WHERE TimeDK IS NOT NULL AND region IN (SELECT region FROM weather_sites))
WHERE rn = 1
