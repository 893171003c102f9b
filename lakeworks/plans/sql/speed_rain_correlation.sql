-- Pearson correlation of hourly speed and rain, per area.
WITH speeds AS (
    SELECT area, city, date_trunc('hour', date_time) AS h, avg(avg_speed_kmh) AS speed FROM clean_traffic GROUP BY ALL
), rains AS (
    SELECT city, date_trunc('hour', date_time) AS h, avg(rain_mm) AS rain FROM clean_weather GROUP BY ALL
)
SELECT area, count(*) AS hours,
       CASE WHEN count(*) > 1 AND min(speed) < max(speed) AND min(rain) < max(rain) THEN corr(speed, rain) END AS correlation
FROM speeds JOIN rains USING (city, h) WHERE speed IS NOT NULL AND rain IS NOT NULL GROUP BY area
