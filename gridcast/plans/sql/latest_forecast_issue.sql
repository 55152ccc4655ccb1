-- Each zone's latest issue (greatest IssuedUTC, then forecast_id), rows with a median.
WITH latest AS (
    SELECT PriceArea, first(forecast_id ORDER BY IssuedUTC DESC, forecast_id DESC) AS forecast_id
    FROM distinct_forecast_rows GROUP BY 1
)
SELECT d.*, date_trunc('hour', d.IssuedUTC) AS IssueHourUTC
FROM distinct_forecast_rows d JOIN latest l USING (PriceArea, forecast_id)
WHERE d.q50 IS NOT NULL
