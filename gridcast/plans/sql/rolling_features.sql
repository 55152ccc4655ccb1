-- Statistics over the n rows before each hour, null below max(1, n div 2) values.
SELECT PriceArea, HourUTC, HourDK, PriceDKK,
       CASE WHEN count(PriceDKK) OVER w6 >= 3 THEN avg(PriceDKK) OVER w6 END AS rolling_mean_6h,
       CASE WHEN count(PriceDKK) OVER w6 >= 3 THEN stddev_samp(PriceDKK) OVER w6 END AS rolling_std_6h,
       CASE WHEN count(PriceDKK) OVER w6 >= 3 THEN min(PriceDKK) OVER w6 END AS rolling_min_6h,
       CASE WHEN count(PriceDKK) OVER w6 >= 3 THEN max(PriceDKK) OVER w6 END AS rolling_max_6h,
       CASE WHEN count(PriceDKK) OVER w12 >= 6 THEN avg(PriceDKK) OVER w12 END AS rolling_mean_12h,
       CASE WHEN count(PriceDKK) OVER w12 >= 6 THEN stddev_samp(PriceDKK) OVER w12 END AS rolling_std_12h,
       CASE WHEN count(PriceDKK) OVER w12 >= 6 THEN min(PriceDKK) OVER w12 END AS rolling_min_12h,
       CASE WHEN count(PriceDKK) OVER w12 >= 6 THEN max(PriceDKK) OVER w12 END AS rolling_max_12h,
       CASE WHEN count(PriceDKK) OVER w24 >= 12 THEN avg(PriceDKK) OVER w24 END AS rolling_mean_24h,
       CASE WHEN count(PriceDKK) OVER w24 >= 12 THEN stddev_samp(PriceDKK) OVER w24 END AS rolling_std_24h,
       CASE WHEN count(PriceDKK) OVER w24 >= 12 THEN min(PriceDKK) OVER w24 END AS rolling_min_24h,
       CASE WHEN count(PriceDKK) OVER w24 >= 12 THEN max(PriceDKK) OVER w24 END AS rolling_max_24h,
       CASE WHEN count(PriceDKK) OVER w48 >= 24 THEN avg(PriceDKK) OVER w48 END AS rolling_mean_48h,
       CASE WHEN count(PriceDKK) OVER w48 >= 24 THEN stddev_samp(PriceDKK) OVER w48 END AS rolling_std_48h,
       CASE WHEN count(PriceDKK) OVER w48 >= 24 THEN min(PriceDKK) OVER w48 END AS rolling_min_48h,
       CASE WHEN count(PriceDKK) OVER w48 >= 24 THEN max(PriceDKK) OVER w48 END AS rolling_max_48h,
       CASE WHEN count(PriceDKK) OVER w168 >= 84 THEN avg(PriceDKK) OVER w168 END AS rolling_mean_168h,
       CASE WHEN count(PriceDKK) OVER w168 >= 84 THEN stddev_samp(PriceDKK) OVER w168 END AS rolling_std_168h,
       CASE WHEN count(PriceDKK) OVER w168 >= 84 THEN min(PriceDKK) OVER w168 END AS rolling_min_168h,
       CASE WHEN count(PriceDKK) OVER w168 >= 84 THEN max(PriceDKK) OVER w168 END AS rolling_max_168h
FROM hourly_price_grid
WINDOW w6 AS (PARTITION BY PriceArea ORDER BY HourUTC ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING),
       w12 AS (PARTITION BY PriceArea ORDER BY HourUTC ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING),
       w24 AS (PARTITION BY PriceArea ORDER BY HourUTC ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING),
       w48 AS (PARTITION BY PriceArea ORDER BY HourUTC ROWS BETWEEN 48 PRECEDING AND 1 PRECEDING),
       w168 AS (PARTITION BY PriceArea ORDER BY HourUTC ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)
