WITH keys AS (
    SELECT PriceArea, Date FROM daily_mean_price
    UNION SELECT PriceArea, Date FROM daily_supply_pivot
    UNION SELECT PriceArea, Date FROM daily_consumption
)
SELECT k.PriceArea, k.Date, p.AvgPriceDKK, s.Solar, s.OnshoreWind, s.OffshoreWind,
       s.TotalRenewables, c.TotalConsumptionkWh, c.AvgConsumptionkWh
FROM keys k
LEFT JOIN daily_mean_price p USING (PriceArea, Date)
LEFT JOIN daily_supply_pivot s USING (PriceArea, Date)
LEFT JOIN daily_consumption c USING (PriceArea, Date)
