WITH t AS (
    SELECT count(*) AS n_rows, min(HourUTC) AS first_time, max(HourUTC) AS last_time,
           count(DISTINCT upper(regexp_replace(PriceArea, '\s', '', 'g'))) AS n_areas,
           count(DISTINCT regexp_replace(ForecastType, '^\s+|\s+$', '', 'g')) AS n_types
    FROM supply_forecasts
), c AS (
    UNPIVOT (SELECT ForecastDayAhead, ForecastIntraday, Forecast5Hour, Forecast1Hour, ForecastCurrent
             FROM supply_forecasts)
    ON COLUMNS(*) INTO NAME "column" VALUE v
), s AS (SELECT "column", count(v) AS non_missing, coalesce(sum(v), 0.0) AS total FROM c GROUP BY 1),
names AS (SELECT unnest(['ForecastDayAhead', 'ForecastIntraday', 'Forecast5Hour', 'Forecast1Hour',
                         'ForecastCurrent']) AS "column")
SELECT n."column", coalesce(s.non_missing, 0) AS non_missing, coalesce(s.total, 0.0) AS total,
       t.n_rows, t.first_time, t.last_time, t.n_areas, t.n_types
FROM names n LEFT JOIN s USING ("column") CROSS JOIN t
