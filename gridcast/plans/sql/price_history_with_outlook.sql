SELECT PriceArea, Date, 'history' AS kind, AvgPriceDKK AS PriceDKK
FROM (SELECT *, row_number() OVER (PARTITION BY PriceArea ORDER BY Date DESC) AS rn
      FROM daily_mean_price) WHERE rn <= 30
UNION ALL
SELECT PriceArea, Date, 'outlook', PredictedAvgDKK FROM daily_outlook
