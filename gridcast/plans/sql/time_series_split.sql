WITH numbered AS (
    SELECT PriceArea, HourUTC, PriceDKK,
           row_number() OVER (PARTITION BY PriceArea ORDER BY HourUTC) AS row_index,
           count(*) OVER (PARTITION BY PriceArea) AS n
    FROM hourly_price_grid
)
SELECT PriceArea, HourUTC, PriceDKK, row_index,
       CASE WHEN row_index <= floor(CAST(n AS DECIMAL(20, 0)) * CAST(0.85 AS DECIMAL(4, 2)))
            THEN 'train' ELSE 'test' END AS split
FROM numbered
