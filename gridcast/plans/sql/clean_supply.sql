-- One supply value per (PriceArea, ForecastType, HourUTC) from the freshest forecast
-- column each zone fills anywhere; labels merged; latest TimestampUTC wins.
WITH labelled AS (
    SELECT upper(regexp_replace(PriceArea, '\s', '', 'g')) AS PriceArea,
           regexp_replace(ForecastType, '^\s+|\s+$', '', 'g') AS raw_type,
           HourUTC, HourDK, ForecastDayAhead, ForecastIntraday, Forecast5Hour, Forecast1Hour,
           ForecastCurrent, TimestampUTC
    FROM supply_forecasts
), known AS (
    SELECT *, CASE raw_type
                WHEN 'SolarPower' THEN 'Solar'
                WHEN 'OnshoreWindPower' THEN 'Onshore Wind'
                WHEN 'Wind Onshore' THEN 'Onshore Wind'
                WHEN 'OffshoreWindPower' THEN 'Offshore Wind'
                WHEN 'Wind Offshore' THEN 'Offshore Wind'
                ELSE raw_type END AS ForecastType
    FROM labelled WHERE PriceArea IN (SELECT PriceArea FROM price_zones)
), chosen AS (
    SELECT PriceArea,
           CASE WHEN count(ForecastCurrent) > 0 THEN 'ForecastCurrent'
                WHEN count(Forecast1Hour) > 0 THEN 'Forecast1Hour'
                WHEN count(Forecast5Hour) > 0 THEN 'Forecast5Hour'
                WHEN count(ForecastIntraday) > 0 THEN 'ForecastIntraday'
                WHEN count(ForecastDayAhead) > 0 THEN 'ForecastDayAhead' END AS ValueColumn
    FROM known GROUP BY PriceArea
), valued AS (
    SELECT k.PriceArea, k.ForecastType, k.HourUTC, k.HourDK, k.TimestampUTC, c.ValueColumn,
           CASE c.ValueColumn
                WHEN 'ForecastCurrent' THEN k.ForecastCurrent
                WHEN 'Forecast1Hour' THEN k.Forecast1Hour
                WHEN 'Forecast5Hour' THEN k.Forecast5Hour
                WHEN 'ForecastIntraday' THEN k.ForecastIntraday
                WHEN 'ForecastDayAhead' THEN k.ForecastDayAhead END AS SupplyMWh
    FROM known k JOIN chosen c USING (PriceArea)
)
SELECT PriceArea, ForecastType, HourUTC, HourDK, SupplyMWh, ValueColumn
FROM (SELECT *, row_number() OVER (PARTITION BY PriceArea, ForecastType, HourUTC
                                   ORDER BY TimestampUTC DESC, SupplyMWh DESC, HourDK DESC) AS rn
      FROM valued WHERE SupplyMWh IS NOT NULL)
WHERE rn = 1
