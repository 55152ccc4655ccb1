SELECT count(*) AS n_rows, coalesce(sum(ConsumptionkWh), 0.0) AS total_kwh,
       count(*) - count(ConsumptionkWh) AS n_null_readings, min(TimeUTC) AS first_time,
       max(TimeUTC) AS last_time
FROM consumption
