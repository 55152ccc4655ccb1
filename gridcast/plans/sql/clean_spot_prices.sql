-- Current landed price per (PriceArea, TimeUTC): zone codes without white space,
-- upper case, known zones only; greatest FetchedUTC, then DKK, then EUR (nulls last).
SELECT PriceArea, TimeUTC, TimeDK, DayAheadPriceEUR, DayAheadPriceDKK, FetchedUTC
FROM (
    SELECT s.*, row_number() OVER (
        PARTITION BY s.PriceArea, s.TimeUTC
        ORDER BY s.FetchedUTC DESC, s.DayAheadPriceDKK DESC NULLS LAST,
                 s.DayAheadPriceEUR DESC NULLS LAST, s.TimeDK DESC) AS rn
    FROM (SELECT upper(regexp_replace(PriceArea, '\s', '', 'g')) AS PriceArea, TimeUTC, TimeDK,
                 DayAheadPriceEUR, DayAheadPriceDKK, FetchedUTC
          FROM spot_prices) s
    WHERE s.PriceArea IN (SELECT PriceArea FROM price_zones)
) WHERE rn = 1
