-- Traffic figures per season of each reading's own month and per area; means not rounded.
SELECT season, area, readings, avg_speed, total_accidents,
       total_accidents / readings AS accidents_per_reading, avg_visibility
FROM (
    SELECT CASE WHEN month(date_time) BETWEEN 3 AND 5 THEN 'Spring'
                WHEN month(date_time) BETWEEN 6 AND 8 THEN 'Summer'
                WHEN month(date_time) BETWEEN 9 AND 11 THEN 'Autumn'
                ELSE 'Winter' END AS season,
           area,
           count(*) AS readings,
           avg(avg_speed_kmh) AS avg_speed,
           CAST(sum(accident_count) AS BIGINT) AS total_accidents,
           avg(visibility_m) AS avg_visibility
    FROM clean_traffic
    GROUP BY 1, 2
) s
