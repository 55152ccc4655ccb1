-- Issued forecasts with re-sent copies counted once.
SELECT DISTINCT ON (forecast_id, horizon_h) * FROM price_forecasts
