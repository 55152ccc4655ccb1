WITH priced AS (
    SELECT *, CAST(TimeDK AS DATE) AS d FROM clean_spot_prices WHERE DayAheadPriceDKK IS NOT NULL
), latest AS (SELECT PriceArea, max(d) AS d FROM priced GROUP BY 1)
SELECT p.PriceArea, p.d AS Date, avg(DayAheadPriceDKK) AS AvgPriceDKK,
       min(DayAheadPriceDKK) AS MinPriceDKK, max(DayAheadPriceDKK) AS MaxPriceDKK,
       max(TimeDK) AS LatestTimeDK,
       first(DayAheadPriceDKK ORDER BY TimeDK DESC, TimeUTC DESC) AS CurrentPriceDKK
FROM priced p JOIN latest l USING (PriceArea, d)
GROUP BY p.PriceArea, p.d
