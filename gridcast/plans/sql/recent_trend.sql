-- Mean of the newest 3 minus mean of the oldest 3 of each series' last 7 daily rows.
WITH series AS (
    SELECT PriceArea, Date, 'price' AS kind, AvgPriceDKK AS v FROM daily_mean_price
    UNION ALL SELECT PriceArea, Date, 'supply', TotalRenewables FROM daily_supply_pivot
    UNION ALL SELECT PriceArea, Date, 'consumption', AvgConsumptionkWh FROM daily_consumption
), last7 AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY PriceArea, kind ORDER BY Date DESC) AS rn
                   FROM series) WHERE rn <= 7
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY PriceArea, kind) AS cnt FROM last7
), trends AS (
    SELECT PriceArea, kind,
           avg(v) FILTER (WHERE rn <= 3) - avg(v) FILTER (WHERE rn > cnt - 3) AS t
    FROM counted GROUP BY 1, 2
)
SELECT z.PriceArea, coalesce(p.t, 0.0) AS PriceTrend, coalesce(s.t, 0.0) AS RenewableTrend,
       coalesce(c.t, 0.0) AS ConsumptionTrend
FROM (SELECT DISTINCT PriceArea FROM daily_mean_price) z
LEFT JOIN trends p ON p.PriceArea = z.PriceArea AND p.kind = 'price'
LEFT JOIN trends s ON s.PriceArea = z.PriceArea AND s.kind = 'supply'
LEFT JOIN trends c ON c.PriceArea = z.PriceArea AND c.kind = 'consumption'
