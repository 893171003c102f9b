-- Clean traffic totals per hour and area; the mean speed is not rounded.
SELECT date_trunc('hour', date_time) AS hour,
       area,
       count(*) AS readings,
       CAST(sum(vehicle_count) AS BIGINT) AS total_vehicles,
       avg(avg_speed_kmh) AS avg_speed,
       CAST(sum(accident_count) AS BIGINT) AS total_accidents,
       count(*) FILTER (WHERE congestion_level = 'High') AS high_congestion
FROM clean_traffic
GROUP BY 1, 2
