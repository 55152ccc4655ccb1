WITH a AS (
    SELECT PriceArea, max(DeltaVsToday) FILTER (WHERE step = 1) AS Day1Delta,
           avg(DeltaVsToday) AS AvgDelta
    FROM daily_outlook GROUP BY 1
)
SELECT z.PriceArea, a.Day1Delta, a.AvgDelta,
       CASE WHEN a.PriceArea IS NULL THEN 'none'
            WHEN a.Day1Delta > 20 OR a.AvgDelta > 15 THEN 'front_load'
            WHEN a.Day1Delta < -20 OR a.AvgDelta < -15 THEN 'wait'
            ELSE 'shift_hourly' END AS Advice,
       CASE WHEN a.PriceArea IS NULL THEN 'recommend-neutral'
            WHEN a.Day1Delta > 20 OR a.AvgDelta > 15 THEN 'recommend-warn'
            WHEN a.Day1Delta < -20 OR a.AvgDelta < -15 THEN 'recommend-good'
            ELSE 'recommend-neutral' END AS Style
FROM (SELECT DISTINCT PriceArea FROM price_zones) z LEFT JOIN a USING (PriceArea)
