SELECT t.PriceArea, cp.TimeDK AS LatestTimeDK, cp.CurrentPriceDKK, st.Date AS LatestDate,
       st.AvgPriceDKK, st.MinPriceDKK, st.MaxPriceDKK, t.PriceTrend, t.RenewableTrend,
       t.ConsumptionTrend, o.OutlookAvgDKK, a.Advice, a.Style
FROM recent_trend t
LEFT JOIN current_price cp USING (PriceArea)
LEFT JOIN latest_day_stats st USING (PriceArea)
LEFT JOIN (SELECT PriceArea, avg(PredictedAvgDKK) AS OutlookAvgDKK FROM daily_outlook GROUP BY 1) o
    USING (PriceArea)
LEFT JOIN outlook_advice a USING (PriceArea)
