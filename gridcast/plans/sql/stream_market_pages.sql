SELECT PriceArea, TimeUTC, TimeDK, DayAheadPriceEUR, DayAheadPriceDKK, FetchedUTC
FROM (SELECT *, row_number() OVER (
          PARTITION BY PriceArea, TimeUTC
          ORDER BY FetchedUTC DESC, DayAheadPriceDKK DESC NULLS LAST,
                   DayAheadPriceEUR DESC NULLS LAST, TimeDK DESC) AS rn
      FROM flatten_market_pages
      WHERE TimeUTC IS NOT NULL AND PriceArea IN (SELECT PriceArea FROM price_zones))
WHERE rn = 1
