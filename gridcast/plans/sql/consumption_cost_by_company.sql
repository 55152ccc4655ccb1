WITH priced AS (
    SELECT c.GridCompanyName, date_trunc('month', c.Date)::DATE AS month, c.ConsumptionkWh / 1000 AS mwh, g.PriceDKK
    FROM clean_consumption c LEFT JOIN hourly_price_grid g
      ON g.PriceArea = c.PriceArea AND g.HourUTC = date_trunc('hour', c.TimeUTC) AND NOT g.filled
), totals AS (
    SELECT GridCompanyName, month, count(PriceDKK) AS n_priced, count(*) - count(PriceDKK) AS n_unpriced,
           coalesce(sum(mwh) FILTER (PriceDKK IS NOT NULL), 0) AS energy_mwh,
           coalesce(sum(mwh * PriceDKK), 0) AS cost_dkk
    FROM priced GROUP BY 1, 2
)
SELECT *, CASE WHEN energy_mwh <> 0 THEN cost_dkk / energy_mwh END AS avg_price_dkk_per_mwh FROM totals
