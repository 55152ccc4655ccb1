SELECT PriceArea, HourUTC, HourDK, PriceDKK,
       lag(PriceDKK, 1) OVER (PARTITION BY PriceArea ORDER BY HourUTC) AS lag_1h,
       lag(PriceDKK, 2) OVER (PARTITION BY PriceArea ORDER BY HourUTC) AS lag_2h,
       lag(PriceDKK, 3) OVER (PARTITION BY PriceArea ORDER BY HourUTC) AS lag_3h,
       lag(PriceDKK, 6) OVER (PARTITION BY PriceArea ORDER BY HourUTC) AS lag_6h,
       lag(PriceDKK, 12) OVER (PARTITION BY PriceArea ORDER BY HourUTC) AS lag_12h,
       lag(PriceDKK, 24) OVER (PARTITION BY PriceArea ORDER BY HourUTC) AS lag_24h,
       lag(PriceDKK, 48) OVER (PARTITION BY PriceArea ORDER BY HourUTC) AS lag_48h,
       lag(PriceDKK, 72) OVER (PARTITION BY PriceArea ORDER BY HourUTC) AS lag_72h,
       lag(PriceDKK, 168) OVER (PARTITION BY PriceArea ORDER BY HourUTC) AS lag_168h
FROM hourly_price_grid
