-- Groups of readings that are equal in every column but row_seq and traffic_id.
SELECT min(row_seq) AS first_row_seq, count(DISTINCT row_seq) AS copies, count(DISTINCT traffic_id) AS distinct_ids,
       first(traffic_id ORDER BY row_seq) AS kept_id
FROM raw_traffic
GROUP BY date_time, area, vehicle_count, avg_speed_kmh, accident_count, congestion_level, road_condition, visibility_m, city
HAVING count(DISTINCT row_seq) > 1
