-- Labels of every issued forecast against what the hour cost in the end, per pair of percentiles.
WITH issued AS (
    SELECT *, date_trunc('hour', IssuedUTC) AS issue_hour FROM distinct_forecast_rows WHERE q50 IS NOT NULL
), issues AS (SELECT DISTINCT PriceArea, forecast_id, issue_hour FROM issued),
observed AS (SELECT PriceArea, HourUTC, PriceDKK FROM hourly_price_grid WHERE NOT filled),
history AS (
    SELECT i.forecast_id, i.PriceArea, o.PriceDKK AS v
    FROM issues i JOIN observed o ON o.PriceArea = i.PriceArea AND o.HourUTC <= i.issue_hour
                                 AND o.HourUTC > i.issue_hour - INTERVAL 720 HOUR
), reference AS (
    SELECT * FROM history QUALIFY count(*) OVER (PARTITION BY forecast_id, PriceArea) >= 10
    UNION ALL SELECT forecast_id, PriceArea, q50 FROM issued
), thresholds AS (
    SELECT r.forecast_id, r.PriceArea, p.low, p.high, quantile_cont(v, 0.1) AS p10, quantile_cont(v, 0.2) AS p20,
           quantile_cont(v, 0.3) AS p30, quantile_cont(v, 0.7) AS p70, quantile_cont(v, 0.8) AS p80, quantile_cont(v, 0.9) AS p90
    FROM reference r, (VALUES (30, 70), (20, 80), (10, 90)) p(low, high) GROUP BY 1, 2, 3, 4
), scored AS (
    SELECT t.PriceArea, t.low, t.high, f.q50, o.PriceDKK AS realised, c.PriceDKK AS paid_now,
           CASE t.low WHEN 30 THEN p30 WHEN 20 THEN p20 ELSE p10 END + 1e-6 AS cheap,
           CASE t.high WHEN 70 THEN p70 WHEN 80 THEN p80 ELSE p90 END - 1e-6 AS expensive
    FROM issued f JOIN thresholds t USING (forecast_id, PriceArea)
    JOIN observed o ON o.PriceArea = f.PriceArea AND o.HourUTC = f.issue_hour + INTERVAL 1 HOUR * f.horizon_h
    ASOF JOIN observed c ON c.PriceArea = f.PriceArea AND c.HourUTC <= f.issue_hour
), labelled AS (
    SELECT *, CASE WHEN q50 <= cheap THEN 'cheap' WHEN q50 >= expensive THEN 'expensive' ELSE 'normal' END AS category,
           CASE WHEN realised <= cheap THEN 'cheap' WHEN realised >= expensive THEN 'expensive' ELSE 'normal' END AS outcome
    FROM scored
)
SELECT PriceArea, low AS cheap_percentile, high AS expensive_percentile, category, count(*) AS n_forecasts,
       count(*) FILTER (category = outcome) AS n_right, avg(paid_now - realised) AS mean_saving_dkk_per_mwh
FROM labelled GROUP BY 1, 2, 3, 4
