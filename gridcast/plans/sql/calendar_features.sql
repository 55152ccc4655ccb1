SELECT g.PriceArea, g.HourUTC, g.HourDK, g.PriceDKK,
       CAST(hour(g.HourDK) AS INTEGER) AS hour, CAST(isodow(g.HourDK) - 1 AS INTEGER) AS day_of_week,
       CAST(month(g.HourDK) AS INTEGER) AS month, CAST(year(g.HourDK) AS INTEGER) AS year,
       CAST(dayofyear(g.HourDK) AS INTEGER) AS day_of_year,
       CAST(weekofyear(g.HourDK) AS INTEGER) AS week_of_year,
       CASE WHEN isodow(g.HourDK) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       hc.is_danish_holiday,
       sin(2 * pi() * hour(g.HourDK) / 24) AS hour_sin, cos(2 * pi() * hour(g.HourDK) / 24) AS hour_cos,
       sin(2 * pi() * (isodow(g.HourDK) - 1) / 7) AS dow_sin,
       cos(2 * pi() * (isodow(g.HourDK) - 1) / 7) AS dow_cos,
       sin(2 * pi() * (month(g.HourDK) - 1) / 12) AS month_sin,
       cos(2 * pi() * (month(g.HourDK) - 1) / 12) AS month_cos,
       sin(2 * pi() * dayofyear(g.HourDK) / 365) AS doy_sin,
       cos(2 * pi() * dayofyear(g.HourDK) / 365) AS doy_cos
FROM hourly_price_grid g JOIN holiday_calendar hc ON hc.Date = CAST(g.HourDK AS DATE)
