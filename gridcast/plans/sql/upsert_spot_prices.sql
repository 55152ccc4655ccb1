-- Landed prices and readable page records together; latest landing wins per key.
WITH candidates AS (
    SELECT upper(regexp_replace(PriceArea, '\s', '', 'g')) AS PriceArea, TimeUTC, TimeDK,
           DayAheadPriceEUR, DayAheadPriceDKK, FetchedUTC
    FROM spot_prices
    UNION ALL
    SELECT PriceArea, TimeUTC, TimeDK, DayAheadPriceEUR, DayAheadPriceDKK, FetchedUTC
    FROM flatten_market_pages WHERE TimeUTC IS NOT NULL
)
SELECT PriceArea, TimeUTC, TimeDK, DayAheadPriceEUR, DayAheadPriceDKK, FetchedUTC
FROM (SELECT *, row_number() OVER (
          PARTITION BY PriceArea, TimeUTC
          ORDER BY FetchedUTC DESC, DayAheadPriceDKK DESC NULLS LAST,
                   DayAheadPriceEUR DESC NULLS LAST, TimeDK DESC) AS rn
      FROM candidates WHERE PriceArea IN (SELECT PriceArea FROM price_zones))
WHERE rn = 1
