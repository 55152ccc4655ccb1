SELECT PriceArea, CAST(TimeDK AS DATE) AS Date, avg(DayAheadPriceDKK) AS AvgPriceDKK,
       count(DayAheadPriceDKK) AS n_prices
FROM clean_spot_prices WHERE DayAheadPriceDKK IS NOT NULL
GROUP BY 1, 2
