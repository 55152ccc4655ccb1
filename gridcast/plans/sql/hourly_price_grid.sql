-- Hourly means on a complete UTC hour grid per zone, gaps carried forward and flagged.
WITH hourly AS (
    SELECT PriceArea, date_trunc('hour', TimeUTC) AS HourUTC, avg(DayAheadPriceDKK) AS price
    FROM clean_spot_prices WHERE DayAheadPriceDKK IS NOT NULL GROUP BY 1, 2
), bounds AS (SELECT PriceArea, min(HourUTC) AS lo, max(HourUTC) AS hi FROM hourly GROUP BY 1),
grid AS (
    SELECT PriceArea, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS HourUTC FROM bounds
)
SELECT g.PriceArea, g.HourUTC,
       timezone('Europe/Copenhagen', timezone('UTC', g.HourUTC)) AS HourDK,
       last_value(h.price IGNORE NULLS) OVER (
           PARTITION BY g.PriceArea ORDER BY g.HourUTC
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS PriceDKK,
       h.price IS NULL AS filled
FROM grid g LEFT JOIN hourly h USING (PriceArea, HourUTC)
