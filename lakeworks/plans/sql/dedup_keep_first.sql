-- Raw traffic rows whose payload (every column but row_seq and traffic_id, NULL equal to
-- NULL) was not seen at a lower row_seq; copies of one row_seq count once.
SELECT DISTINCT row_seq, traffic_id, date_time, area, vehicle_count, avg_speed_kmh, accident_count,
       congestion_level, road_condition, visibility_m, city
FROM (
    SELECT *, min(row_seq) OVER (
        PARTITION BY date_time, area, vehicle_count, avg_speed_kmh, accident_count, congestion_level,
                     road_condition, visibility_m, city
    ) AS first_seq
    FROM raw_traffic
) t
WHERE row_seq = first_seq
