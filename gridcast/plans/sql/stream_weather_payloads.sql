SELECT region, TimeDK, wind_speed_10m, wind_direction_10m, wind_speed_100m, wind_direction_100m,
       shortwave_radiation, cloud_cover, temperature_2m, pressure_msl
FROM (SELECT *, row_number() OVER (
          PARTITION BY region, TimeDK
          ORDER BY FetchedUTC DESC, position DESC, temperature_2m DESC NULLS LAST,
                   pressure_msl DESC NULLS LAST, wind_speed_10m DESC NULLS LAST,
                   wind_direction_10m DESC NULLS LAST, wind_speed_100m DESC NULLS LAST,
                   wind_direction_100m DESC NULLS LAST, shortwave_radiation DESC NULLS LAST,
                   cloud_cover DESC NULLS LAST) AS rn
      FROM flatten_weather_payloads
      WHERE TimeDK IS NOT NULL AND region IN (SELECT region FROM weather_sites))
WHERE rn = 1
