SELECT PriceArea, Date, sum(ConsumptionkWh) AS TotalConsumptionkWh,
       avg(ConsumptionkWh) AS AvgConsumptionkWh, count(ConsumptionkWh) AS n_readings
FROM clean_consumption GROUP BY 1, 2
