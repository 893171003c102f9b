-- Ids that stand for more than one payload.
WITH readings AS (
    SELECT 'raw_traffic' AS table_name, traffic_id AS id, row_seq,
           row(date_time, area, vehicle_count, avg_speed_kmh, accident_count, congestion_level, road_condition,
               visibility_m, city)::VARCHAR AS payload
    FROM raw_traffic
    UNION ALL
    SELECT 'raw_weather', weather_id, row_seq,
           row(temperature_c, date_time, humidity, rain_mm, season, wind_speed_kmh, visibility_m, weather_condition,
               air_pressure_hpa, city)::VARCHAR
    FROM raw_weather
)
SELECT table_name, id, count(DISTINCT row_seq) AS rows, count(DISTINCT payload) AS payloads,
       min(row_seq) AS first_row_seq, max(row_seq) AS last_row_seq
FROM readings WHERE id IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT payload) > 1
