WITH actual_cells AS (
    UNPIVOT (SELECT * EXCLUDE (TimeDK, region, Latitude, Longitude, Elevation, Timezone,
                               TimezoneAbbreviation) FROM weather_actuals)
    ON COLUMNS(*) INTO NAME "column" VALUE v
), forecast_cells AS (
    UNPIVOT (SELECT * EXCLUDE (TimeDK, region, Latitude, Longitude, Elevation, Timezone,
                               TimezoneAbbreviation) FROM weather_forecasts)
    ON COLUMNS(*) INTO NAME "column" VALUE v
), counts AS (
    SELECT 'weather_actuals' AS source_table, "column", count(v) AS non_null FROM actual_cells GROUP BY 2
    UNION ALL
    SELECT 'weather_forecasts', "column", count(v) FROM forecast_cells GROUP BY 2
), tables AS (
    SELECT 'weather_actuals' AS source_table, count(*) AS n_rows, min(TimeDK) AS first_time,
           max(TimeDK) AS last_time, count(DISTINCT region) AS n_regions FROM weather_actuals
    UNION ALL
    SELECT 'weather_forecasts', count(*), min(TimeDK), max(TimeDK), count(DISTINCT region)
    FROM weather_forecasts
)
SELECT c.source_table, c."column", c.non_null, t.n_rows, t.first_time, t.last_time, t.n_regions
FROM counts c JOIN tables t USING (source_table)
