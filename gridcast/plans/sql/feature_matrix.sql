-- All 49 features per grid hour, one row per horizon with y = price h rows later;
-- rows with any null dropped.
WITH targets AS (
    SELECT PriceArea, HourUTC, h.horizon_h,
           lead(PriceDKK, h.horizon_h) OVER (PARTITION BY PriceArea, h.horizon_h ORDER BY HourUTC) AS y
    FROM hourly_price_grid
    CROSS JOIN (SELECT CAST(unnest([1, 2, 3, 6, 12, 18, 24, 48, 72, 96, 120, 144, 168]) AS INTEGER)
                AS horizon_h) h
), wide AS (
    SELECT t.PriceArea, t.HourUTC, c.HourDK, t.horizon_h, c.PriceDKK, t.y,
           c.* EXCLUDE (PriceArea, HourUTC, HourDK, PriceDKK),
           l.* EXCLUDE (PriceArea, HourUTC, HourDK, PriceDKK),
           r.* EXCLUDE (PriceArea, HourUTC, HourDK, PriceDKK),
           tr.* EXCLUDE (PriceArea, HourUTC, HourDK, PriceDKK)
    FROM targets t
    JOIN calendar_features c USING (PriceArea, HourUTC)
    JOIN lag_features l USING (PriceArea, HourUTC)
    JOIN rolling_features r USING (PriceArea, HourUTC)
    JOIN trend_features tr USING (PriceArea, HourUTC)
)
SELECT * FROM wide WHERE COLUMNS(*) IS NOT NULL
