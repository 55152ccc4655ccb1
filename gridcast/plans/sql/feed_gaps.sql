-- Every hour a series should have (from its first to the feed's last) that it lacks,
-- grouped into runs of neighbouring hours.
WITH present AS (
    SELECT DISTINCT 'spot_prices' AS feed, PriceArea AS series, date_trunc('hour', TimeUTC) AS h
    FROM clean_spot_prices WHERE DayAheadPriceDKK IS NOT NULL
    UNION SELECT 'consumption', GridArea, date_trunc('hour', TimeUTC) FROM clean_consumption
    UNION SELECT 'supply_forecasts', PriceArea || '/' || ForecastType, date_trunc('hour', HourUTC) FROM clean_supply
), spans AS (
    SELECT p.feed, p.series, min(p.h) AS lo, any_value(e.hi) AS hi
    FROM present p JOIN (SELECT feed, max(h) AS hi FROM present GROUP BY 1) e USING (feed) GROUP BY 1, 2
), missing AS (
    SELECT feed, series, h FROM (SELECT feed, series, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS h FROM spans)
    EXCEPT SELECT feed, series, h FROM present
), runs AS (
    SELECT *, h - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY feed, series ORDER BY h) AS run FROM missing
)
SELECT feed, series, min(h) AS GapStartUTC, max(h) + INTERVAL 1 HOUR AS GapEndUTC, count(*) AS n_hours
FROM runs GROUP BY feed, series, run
