-- Each traffic reading once, under the most frequent condition of its hour (ties: smallest text).
WITH per_hour AS (
    SELECT city, date_trunc('hour', date_time) AS h, weather_condition AS c, count(*) AS n
    FROM clean_weather GROUP BY ALL
), prevailing AS (
    SELECT city, h, c FROM per_hour QUALIFY row_number() OVER (PARTITION BY city, h ORDER BY n DESC, c) = 1
)
SELECT coalesce(p.c, 'Unknown') AS weather_condition, count(*) AS traffic_readings,
       CAST(sum(accident_count) AS BIGINT) AS total_accidents,
       sum(accident_count) / count(*) AS accidents_per_reading, avg(avg_speed_kmh) AS avg_speed
FROM clean_traffic t LEFT JOIN prevailing p ON t.city = p.city AND date_trunc('hour', t.date_time) = p.h
GROUP BY 1
