SELECT row_number() OVER (ORDER BY DayAheadPriceDKK DESC NULLS LAST, PriceArea, TimeUTC) AS position,
       PriceArea, TimeUTC, TimeDK, DayAheadPriceEUR, DayAheadPriceDKK
FROM clean_spot_prices
ORDER BY position
LIMIT 100
