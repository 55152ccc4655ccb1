WITH last7 AS (
    SELECT * FROM (SELECT PriceArea, Date, AvgPriceDKK,
                          row_number() OVER (PARTITION BY PriceArea ORDER BY Date DESC) AS rn
                   FROM daily_mean_price) WHERE rn <= 7
), anchor AS (
    SELECT PriceArea, max(Date) AS latest, max(AvgPriceDKK) FILTER (WHERE rn = 1) AS today,
           avg(AvgPriceDKK) AS base
    FROM last7 GROUP BY 1
), predicted AS (
    SELECT a.PriceArea, a.latest + CAST(s.step AS INTEGER) AS Date, CAST(s.step AS INTEGER) AS step,
           greatest(0.0, a.base + 0.15 * s.step * (a.today - a.base)
                         - 0.015 * t.RenewableTrend + 0.0008 * t.ConsumptionTrend) AS PredictedAvgDKK,
           a.today
    FROM anchor a JOIN recent_trend t USING (PriceArea) CROSS JOIN range(1, 6) s(step)
)
SELECT PriceArea, Date, step, PredictedAvgDKK, PredictedAvgDKK - today AS DeltaVsToday,
       CASE WHEN PredictedAvgDKK - today <= -25 THEN 'softening'
            WHEN PredictedAvgDKK - today >= 25 THEN 'rising' ELSE 'stable' END AS Reason
FROM predicted
