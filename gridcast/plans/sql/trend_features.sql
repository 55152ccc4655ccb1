SELECT PriceArea, HourUTC, HourDK, PriceDKK,
       PriceDKK - lag_1h AS price_diff_1h, PriceDKK - lag_24h AS price_diff_24h,
       CASE WHEN lag_24h <> 0 THEN PriceDKK / lag_24h - 1 END AS price_pct_change_24h,
       CASE WHEN lag_168h <> 0 THEN PriceDKK / lag_168h - 1 END AS price_pct_change_168h
FROM lag_features
