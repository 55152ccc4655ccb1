-- 30th and 70th percentiles of the 720 observed hours up to the issue hour plus the
-- issue's medians (medians alone with fewer than 10 observed hours).
WITH issue AS (SELECT DISTINCT PriceArea, forecast_id, IssueHourUTC FROM latest_forecast_issue),
history AS (
    SELECT i.PriceArea, g.PriceDKK AS v
    FROM issue i JOIN hourly_price_grid g
      ON g.PriceArea = i.PriceArea AND NOT g.filled
     AND g.HourUTC <= i.IssueHourUTC AND g.HourUTC > i.IssueHourUTC - INTERVAL 720 HOUR
), counts AS (
    SELECT i.PriceArea, i.forecast_id, count(h.v) AS n_history
    FROM issue i LEFT JOIN history h USING (PriceArea) GROUP BY 1, 2
), reference AS (
    SELECT h.PriceArea, h.v FROM history h JOIN counts c USING (PriceArea) WHERE c.n_history >= 10
    UNION ALL SELECT PriceArea, q50 FROM latest_forecast_issue
)
SELECT c.PriceArea, c.forecast_id, c.n_history, quantile_cont(r.v, 0.3) AS cheap_threshold,
       quantile_cont(r.v, 0.7) AS expensive_threshold
FROM counts c JOIN reference r USING (PriceArea)
GROUP BY 1, 2, 3
