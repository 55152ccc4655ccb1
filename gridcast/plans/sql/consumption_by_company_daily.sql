WITH hourly AS (
    SELECT GridCompanyName, Date, TimeUTC, sum(ConsumptionkWh) AS hour_total, count(*) AS n
    FROM clean_consumption GROUP BY 1, 2, 3
), daily AS (
    SELECT GridCompanyName, Date, sum(hour_total) AS TotalConsumptionkWh, sum(n) AS n_readings,
           first(TimeUTC ORDER BY hour_total DESC, TimeUTC) AS PeakHourUTC
    FROM hourly GROUP BY 1, 2
), areas AS (
    SELECT GridCompanyName, Date, count(DISTINCT GridArea) AS n_grid_areas
    FROM clean_consumption GROUP BY 1, 2
)
SELECT d.GridCompanyName, d.Date, d.TotalConsumptionkWh, a.n_grid_areas, d.n_readings, d.PeakHourUTC
FROM daily d JOIN areas a USING (GridCompanyName, Date)
