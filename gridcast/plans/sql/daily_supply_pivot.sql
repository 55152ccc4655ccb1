WITH d AS (
    SELECT PriceArea, CAST(HourDK AS DATE) AS Date,
           avg(SupplyMWh) FILTER (WHERE ForecastType = 'Solar') AS Solar,
           avg(SupplyMWh) FILTER (WHERE ForecastType = 'Onshore Wind') AS OnshoreWind,
           avg(SupplyMWh) FILTER (WHERE ForecastType = 'Offshore Wind') AS OffshoreWind
    FROM clean_supply WHERE ForecastType IN ('Solar', 'Onshore Wind', 'Offshore Wind')
    GROUP BY 1, 2
)
SELECT *, coalesce(Solar, 0) + coalesce(OnshoreWind, 0) + coalesce(OffshoreWind, 0)
          AS TotalRenewables
FROM d
