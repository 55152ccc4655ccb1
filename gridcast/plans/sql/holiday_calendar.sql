-- Danish public holidays: 1 January, 25-26 December and Easter Sunday offsets
-- -3, -2, 0, 1, 39, 49, 50 (plus 26, Great Prayer Day, up to 2023).
WITH span AS (
    SELECT min(CAST(HourDK AS DATE)) AS lo, max(CAST(HourDK AS DATE)) AS hi FROM hourly_price_grid
), dates AS (
    SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP),
                                       INTERVAL 1 DAY)) AS DATE) AS Date FROM span
), easter_terms AS (
    SELECT Date, year(Date) AS y, year(Date) % 19 AS a, year(Date) // 100 AS b,
           year(Date) % 100 AS c FROM dates
), easter_terms2 AS (
    SELECT *, b // 4 AS d, b % 4 AS e, (b + 8) // 25 AS f, c // 4 AS i, c % 4 AS k FROM easter_terms
), easter_terms3 AS (
    SELECT *, (19 * a + b - d - ((b - f + 1) // 3) + 15) % 30 AS h FROM easter_terms2
), easter_terms4 AS (
    SELECT *, (32 + 2 * e + 2 * i - h - k) % 7 AS l FROM easter_terms3
), easter AS (
    SELECT Date, y, make_date(y, CAST((h + l - 7 * ((a + 11 * h + 22 * l) // 451) + 114) // 31 AS INTEGER),
                              CAST((h + l - 7 * ((a + 11 * h + 22 * l) // 451) + 114) % 31 + 1 AS INTEGER))
                    AS easter_sunday
    FROM easter_terms4
)
SELECT Date,
       CAST(CASE WHEN (month(Date) = 1 AND day(Date) = 1) OR (month(Date) = 12 AND day(Date) IN (25, 26))
                   OR datediff('day', easter_sunday, Date) IN (-3, -2, 0, 1, 39, 49, 50)
                   OR (datediff('day', easter_sunday, Date) = 26 AND y <= 2023)
                 THEN 1 ELSE 0 END AS INTEGER) AS is_danish_holiday
FROM easter
