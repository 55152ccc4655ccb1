-- Records of readable pages (JSON object with a records list), prices as numbers or numeric text.
WITH readable AS (
    SELECT page_id, FetchedUTC, body FROM market_pages
    WHERE CASE WHEN json_valid(body)
               THEN json_type(body) = 'OBJECT' AND json_type(body, '$.records') = 'ARRAY'
               ELSE false END
), elements AS (
    SELECT page_id, FetchedUTC, unnest(json_extract(body, '$.records[*]')) AS e FROM readable
)
SELECT page_id, FetchedUTC,
       TRY_CAST(json_extract_string(e, '$.TimeUTC') AS TIMESTAMP) AS TimeUTC,
       TRY_CAST(json_extract_string(e, '$.TimeDK') AS TIMESTAMP) AS TimeDK,
       upper(regexp_replace(json_extract_string(e, '$.PriceArea'), '\s', '', 'g')) AS PriceArea,
       TRY_CAST(json_extract_string(e, '$.DayAheadPriceEUR') AS DOUBLE) AS DayAheadPriceEUR,
       TRY_CAST(json_extract_string(e, '$.DayAheadPriceDKK') AS DOUBLE) AS DayAheadPriceDKK
FROM elements
