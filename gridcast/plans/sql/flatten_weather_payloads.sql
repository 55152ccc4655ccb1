-- Hourly rows of readable replies (object with an hourly object holding a time list).
WITH readable AS (
    SELECT payload_id, region, FetchedUTC, body FROM weather_payloads
    WHERE CASE WHEN json_valid(body)
               THEN json_type(body) = 'OBJECT' AND json_type(body, '$.hourly') = 'OBJECT'
                    AND json_type(body, '$.hourly.time') = 'ARRAY'
               ELSE false END
), positions AS (
    SELECT *, unnest(range(CAST(json_array_length(body, '$.hourly.time') AS BIGINT))) AS position
    FROM readable
)
SELECT payload_id, CAST(position AS INTEGER) AS position, region, FetchedUTC,
       TRY_CAST(json_extract_string(body, '$.hourly.time[' || position || ']') AS TIMESTAMP) AS TimeDK,
       TRY_CAST(json_extract_string(body, '$.latitude') AS DOUBLE) AS Latitude,
       TRY_CAST(json_extract_string(body, '$.longitude') AS DOUBLE) AS Longitude,
       TRY_CAST(json_extract_string(body, '$.elevation') AS DOUBLE) AS Elevation,
       json_extract_string(body, '$.timezone_abbreviation') AS TimezoneAbbreviation,
       TRY_CAST(json_extract_string(body, '$.hourly.wind_speed_10m[' || position || ']') AS DOUBLE) AS wind_speed_10m,
       TRY_CAST(json_extract_string(body, '$.hourly.wind_direction_10m[' || position || ']') AS DOUBLE) AS wind_direction_10m,
       TRY_CAST(json_extract_string(body, '$.hourly.wind_speed_100m[' || position || ']') AS DOUBLE) AS wind_speed_100m,
       TRY_CAST(json_extract_string(body, '$.hourly.wind_direction_100m[' || position || ']') AS DOUBLE) AS wind_direction_100m,
       TRY_CAST(json_extract_string(body, '$.hourly.shortwave_radiation[' || position || ']') AS DOUBLE) AS shortwave_radiation,
       TRY_CAST(json_extract_string(body, '$.hourly.cloud_cover[' || position || ']') AS DOUBLE) AS cloud_cover,
       TRY_CAST(json_extract_string(body, '$.hourly.temperature_2m[' || position || ']') AS DOUBLE) AS temperature_2m,
       TRY_CAST(json_extract_string(body, '$.hourly.pressure_msl[' || position || ']') AS DOUBLE) AS pressure_msl
FROM positions
