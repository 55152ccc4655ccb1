WITH anchors AS (SELECT PriceArea, max(Date) AS anchor FROM daily_mean_price GROUP BY 1),
dates AS (
    SELECT DISTINCT k.PriceArea, k.Date
    FROM (SELECT PriceArea, Date FROM daily_mean_price
          UNION ALL SELECT PriceArea, Date FROM daily_supply_pivot
          UNION ALL SELECT PriceArea, Date FROM daily_consumption) k
    JOIN anchors a USING (PriceArea)
    WHERE k.Date BETWEEN a.anchor - 5 AND a.anchor + 5
)
SELECT d.PriceArea, d.Date, p.AvgPriceDKK, s.Solar, s.OnshoreWind, s.OffshoreWind,
       s.TotalRenewables, c.TotalConsumptionkWh, c.AvgConsumptionkWh
FROM dates d
LEFT JOIN daily_mean_price p USING (PriceArea, Date)
LEFT JOIN daily_supply_pivot s USING (PriceArea, Date)
LEFT JOIN daily_consumption c USING (PriceArea, Date)
