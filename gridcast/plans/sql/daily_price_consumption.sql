SELECT p.PriceArea, p.Date,
       CAST(row_number() OVER (PARTITION BY p.PriceArea ORDER BY p.Date) - 1 AS INTEGER) AS day_index,
       p.AvgPriceDKK AS PriceDKK, s.SystemMWh
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY PriceArea ORDER BY Date DESC) AS rn
                     FROM daily_mean_price) WHERE rn <= 60) p
JOIN daily_system_consumption s USING (PriceArea, Date)
