WITH priced AS (
    SELECT *, CAST(TimeDK AS DATE) AS d FROM clean_spot_prices WHERE DayAheadPriceDKK IS NOT NULL
), latest AS (SELECT PriceArea, max(d) AS d FROM priced GROUP BY 1)
SELECT p.PriceArea, CAST(p.d AS TIMESTAMP) + to_hours(hour(p.TimeDK)) AS HourDK,
       avg(p.DayAheadPriceDKK) AS AvgPriceDKK
FROM priced p JOIN latest l USING (PriceArea, d)
GROUP BY p.PriceArea, p.d, hour(p.TimeDK)
