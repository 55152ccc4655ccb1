-- Days summed when the median day has more than one reading, else the day's
-- earliest reading; the last 60 dates of zones holding at least 60.
WITH days AS (
    SELECT PriceArea, Date, count(*) AS n, sum(ConsumptionkWh) AS total,
           first(ConsumptionkWh ORDER BY TimeUTC, ConsumptionkWh) AS first_value
    FROM clean_consumption GROUP BY 1, 2
), zones AS (
    SELECT PriceArea, median(n) AS median_n, count(*) AS n_dates FROM days GROUP BY 1
), ranked AS (
    SELECT d.*, z.median_n, z.n_dates,
           row_number() OVER (PARTITION BY d.PriceArea ORDER BY d.Date DESC) AS rn
    FROM days d JOIN zones z USING (PriceArea)
)
SELECT PriceArea, Date,
       (CASE WHEN median_n > 1 THEN total ELSE first_value END) / 1000.0 AS SystemMWh
FROM ranked WHERE n_dates >= 60 AND rn <= 60
