-- Traffic hours without any weather reading, per day.
WITH hours AS (
    SELECT city, date_trunc('hour', date_time) AS h, count(*) AS readings FROM clean_traffic GROUP BY ALL
), marked AS (
    SELECT *, NOT EXISTS (
        FROM clean_weather w WHERE w.city = hours.city AND date_trunc('hour', w.date_time) = hours.h
    ) AS uncovered
    FROM hours
)
SELECT CAST(date_trunc('day', h) AS TIMESTAMP) AS day, count(*) AS traffic_hours,
       count(*) FILTER (uncovered) AS uncovered_hours,
       CAST(coalesce(sum(readings) FILTER (uncovered), 0) AS BIGINT) AS uncovered_readings
FROM marked GROUP BY 1
