SELECT PriceArea, forecast_id, IssuedUTC, min(q50) AS min_price, max(q50) AS max_price,
       avg(q50) AS mean_price, max(q50) - min(q50) AS price_range,
       first(horizon_h ORDER BY q50, horizon_h) AS cheapest_horizon_h,
       first(horizon_h ORDER BY q50 DESC, horizon_h) AS dearest_horizon_h
FROM latest_forecast_issue GROUP BY 1, 2, 3
