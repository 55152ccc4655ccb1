-- Per day: perfect-foresight forecast (floored at 200), the cheapest of the next 5 days
-- (earliest on ties) and the spread in DKK/kWh; household and flexible energy.
WITH days AS (
    SELECT PriceArea, Date, day_index, PriceDKK AS price, greatest(200.0, PriceDKK) AS forecast,
           SystemMWh AS system, 0.35 * SystemMWh AS household, 0.23 * 0.35 * SystemMWh AS flexible
    FROM daily_price_consumption
), candidates AS (
    SELECT d.PriceArea, d.day_index, t.day_index AS target, t.forecast AS target_forecast,
           row_number() OVER (PARTITION BY d.PriceArea, d.day_index
                              ORDER BY t.forecast, t.day_index) AS r
    FROM days d JOIN days t
      ON t.PriceArea = d.PriceArea AND t.day_index BETWEEN d.day_index + 1 AND d.day_index + 5
)
SELECT d.*, coalesce(c.target, -1) AS target,
       CASE WHEN c.target IS NULL THEN 0.0 ELSE (d.price - c.target_forecast) / 1000.0 END AS spread
FROM days d LEFT JOIN (SELECT * FROM candidates WHERE r = 1) c USING (PriceArea, day_index)
