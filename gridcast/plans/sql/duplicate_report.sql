WITH distinct_keys AS (
    SELECT 'spot_prices' AS source_table, PriceArea || '|' || TimeUTC AS k
    FROM (SELECT DISTINCT * FROM spot_prices)
    UNION ALL SELECT 'consumption', GridArea || '|' || TimeUTC FROM (SELECT DISTINCT * FROM consumption)
    UNION ALL SELECT 'supply_forecasts', PriceArea || '|' || ForecastType || '|' || HourUTC
    FROM (SELECT DISTINCT * FROM supply_forecasts)
    UNION ALL SELECT 'weather_actuals', region || '|' || TimeDK FROM (SELECT DISTINCT * FROM weather_actuals)
    UNION ALL SELECT 'weather_forecasts', region || '|' || TimeDK
    FROM (SELECT DISTINCT * FROM weather_forecasts)
), sizes AS (
    SELECT 'spot_prices' AS source_table, count(*) AS n_rows FROM spot_prices
    UNION ALL SELECT 'consumption', count(*) FROM consumption
    UNION ALL SELECT 'supply_forecasts', count(*) FROM supply_forecasts
    UNION ALL SELECT 'weather_actuals', count(*) FROM weather_actuals
    UNION ALL SELECT 'weather_forecasts', count(*) FROM weather_forecasts
)
SELECT source_table, s.n_rows, sum(variants) AS n_distinct_rows, count(*) AS n_keys,
       count(*) FILTER (WHERE variants > 1) AS n_conflicting_keys
FROM (SELECT source_table, k, count(*) AS variants FROM distinct_keys GROUP BY 1, 2)
JOIN sizes s USING (source_table)
GROUP BY source_table, s.n_rows
