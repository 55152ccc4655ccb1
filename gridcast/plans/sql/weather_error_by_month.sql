SELECT forecast_variable, actual_variable, horizon_hours, month(TimeDK)::INT AS month, count(*) AS n,
       avg(error) AS mean_error, stddev_samp(error) AS std_error, avg(abs(error)) AS mae,
       sqrt(avg(error * error)) AS rmse,
       quantile_cont(error, 0.05) AS p05_error, quantile_cont(error, 0.25) AS p25_error,
       quantile_cont(error, 0.5) AS p50_error, quantile_cont(error, 0.75) AS p75_error,
       quantile_cont(error, 0.95) AS p95_error
FROM weather_error_rows GROUP BY 1, 2, 3, 4
