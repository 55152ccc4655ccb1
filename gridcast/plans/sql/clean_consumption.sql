-- Current reading per (GridArea, TimeUTC) of known zones, null readings dropped,
-- company names NFC, stripped, inner white space collapsed, upper case.
SELECT GridArea, TimeUTC, TimeDK, Date, PriceArea, GridCompanyName, ConsumptionkWh, FetchedUTC
FROM (
    SELECT n.*, row_number() OVER (
        PARTITION BY n.GridArea, n.TimeUTC
        ORDER BY n.FetchedUTC DESC, n.ConsumptionkWh DESC, n.TimeDK DESC, n.PriceArea DESC,
                 n.GridCompanyName DESC) AS rn
    FROM (SELECT regexp_replace(GridArea, '^\s+|\s+$', '', 'g') AS GridArea, TimeUTC, TimeDK, Date,
                 upper(regexp_replace(PriceArea, '\s', '', 'g')) AS PriceArea,
                 upper(regexp_replace(regexp_replace(nfc_normalize(GridCompanyName),
                                                     '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))
                     AS GridCompanyName,
                 ConsumptionkWh, FetchedUTC
          FROM consumption WHERE ConsumptionkWh IS NOT NULL) n
    WHERE n.PriceArea IN (SELECT PriceArea FROM price_zones)
) WHERE rn = 1
