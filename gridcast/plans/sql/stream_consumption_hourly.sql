SELECT PriceArea, TimeUTC, sum(ConsumptionkWh) AS TotalConsumptionkWh, count(*) AS n_grid_areas
FROM clean_consumption GROUP BY 1, 2
