SELECT PriceArea, HourUTC, HourDK, PriceDKK, filled, CAST(recency AS INTEGER) AS recency
FROM (SELECT *, row_number() OVER (PARTITION BY PriceArea ORDER BY HourUTC DESC) AS recency
      FROM hourly_price_grid)
WHERE recency <= 720
