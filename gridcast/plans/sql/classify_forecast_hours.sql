SELECT l.PriceArea, l.horizon_h, l.q50,
       CASE WHEN l.q50 <= t.cheap_threshold THEN 'cheap'
            WHEN l.q50 >= t.expensive_threshold THEN 'expensive' ELSE 'normal' END AS category,
       CASE WHEN l.horizon_h < 24
                THEN l.horizon_h || CASE WHEN l.horizon_h = 1 THEN ' hour' ELSE ' hours' END
            ELSE (l.horizon_h // 24) || CASE WHEN l.horizon_h // 24 = 1 THEN ' day' ELSE ' days' END
                 || CASE WHEN l.horizon_h % 24 = 0 THEN ''
                         ELSE ' and ' || (l.horizon_h % 24)
                              || CASE WHEN l.horizon_h % 24 = 1 THEN ' hour' ELSE ' hours' END END
       END AS horizon_label
FROM latest_forecast_issue l JOIN price_thresholds t USING (PriceArea)
