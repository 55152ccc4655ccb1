-- Default slice: the 365 days ending one hour after the newest record, all zones.
WITH bounds AS (
    SELECT max(TimeUTC) + INTERVAL 1 HOUR AS hi, max(TimeUTC) + INTERVAL 1 HOUR - INTERVAL 365 DAY AS lo
    FROM clean_spot_prices
)
SELECT PriceArea, TimeUTC, TimeDK, DayAheadPriceEUR, DayAheadPriceDKK
FROM clean_spot_prices, bounds WHERE TimeUTC >= lo AND TimeUTC < hi
