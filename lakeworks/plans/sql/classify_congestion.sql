-- The congestion level that counts and speed imply, beside the stated one.
WITH levels AS (
    SELECT DISTINCT ON (row_seq) row_seq, vehicle_count, avg_speed_kmh, congestion_level,
           CASE WHEN vehicle_count < 1000 AND avg_speed_kmh > 60 THEN 'Low'
                WHEN vehicle_count > 4500 OR avg_speed_kmh < 15 THEN 'High' ELSE 'Medium' END AS derived_level
    FROM raw_traffic
)
SELECT *, congestion_level IS NOT DISTINCT FROM derived_level AS agrees FROM levels
