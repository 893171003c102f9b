-- Traffic per area and road condition over silver traffic; NULL measures count as zero.
WITH g AS (
    SELECT coalesce(area, 'Unknown') AS area, coalesce(road_condition, 'Unknown') AS road_condition,
           count(*) AS n,
           CAST(sum(coalesce(vehicle_count, 0)) AS BIGINT) AS total_vehicles,
           sum(CAST(coalesce(avg_speed_kmh, 0) AS DECIMAL(18,3))) AS s_sum,
           CAST(sum(coalesce(accident_count, 0)) AS BIGINT) AS total_accidents,
           sum(CAST(coalesce(visibility_m, 0) AS DECIMAL(18,3))) AS v_sum
    FROM clean_traffic GROUP BY ALL
)
SELECT area, road_condition, n AS records_count, total_vehicles,
    sign(s_sum) * ((2 * CAST(abs(s_sum) * 1000 AS HUGEINT) + 10 * n) // (20 * n)) / 100.0 AS avg_speed,
    total_accidents,
    sign(v_sum) * ((2 * CAST(abs(v_sum) * 1000 AS HUGEINT) + 10 * n) // (20 * n)) / 100.0 AS avg_visibility
FROM g
