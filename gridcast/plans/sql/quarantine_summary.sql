WITH counts AS (
    SELECT 'spot_prices' AS source_table, 'unknown_zone' AS reason, count(*) AS n FROM spot_prices
    WHERE upper(regexp_replace(PriceArea, '\s', '', 'g')) NOT IN (SELECT PriceArea FROM price_zones)
    UNION ALL
    SELECT 'consumption', 'unknown_zone', count(*) FROM consumption
    WHERE upper(regexp_replace(PriceArea, '\s', '', 'g')) NOT IN (SELECT PriceArea FROM price_zones)
    UNION ALL
    SELECT 'supply_forecasts', 'unknown_zone', count(*) FROM supply_forecasts
    WHERE upper(regexp_replace(PriceArea, '\s', '', 'g')) NOT IN (SELECT PriceArea FROM price_zones)
    UNION ALL
    SELECT 'market_pages', 'unreadable_page', count(*) FROM market_pages
    WHERE NOT CASE WHEN json_valid(body)
                   THEN json_type(body) = 'OBJECT'
                        AND coalesce(json_type(body, '$.records') = 'ARRAY', false)
                   ELSE false END
    UNION ALL
    SELECT 'weather_payloads', 'unreadable_reply', count(*) FROM weather_payloads
    WHERE NOT CASE WHEN json_valid(body)
                   THEN json_type(body) = 'OBJECT'
                        AND coalesce(json_type(body, '$.hourly') = 'OBJECT', false)
                        AND coalesce(json_type(body, '$.hourly.time') = 'ARRAY', false)
                   ELSE false END
    UNION ALL
    SELECT 'weather_payloads', 'unknown_site', count(*) FROM weather_payloads
    WHERE region NOT IN (SELECT region FROM weather_sites)
)
SELECT * FROM counts WHERE n > 0
