-- Daily analysis by the direct pairing of every traffic row with every weather row of its hour.
WITH t AS (
    SELECT *, date_trunc('hour', date_time) AS h, CAST(date_trunc('day', date_time) AS TIMESTAMP) AS d,
           coalesce(area, 'Unknown') AS a
    FROM clean_traffic WHERE date_time IS NOT NULL
), w AS (
    SELECT *, date_trunc('hour', date_time) AS h FROM clean_weather
), p AS (
    SELECT t.d, t.a, coalesce(w.weather_condition, 'Unknown') AS c, t.traffic_id, w.weather_id,
           w.temperature_c, t.avg_speed_kmh, t.accident_count, t.vehicle_count
    FROM t LEFT JOIN w ON t.h = w.h AND t.city = w.city
), g AS (
    SELECT d, a, c, count(DISTINCT traffic_id) AS tm, count(DISTINCT weather_id) AS wm,
           sum(CAST(temperature_c AS DECIMAL(18,3))) AS t_sum, count(temperature_c) AS t_n,
           sum(CAST(avg_speed_kmh AS DECIMAL(18,3))) AS s_sum, count(avg_speed_kmh) AS s_n,
           CAST(sum(accident_count) AS BIGINT) AS total_accidents,
           sum(CAST(vehicle_count AS DECIMAL(18,3))) AS v_sum, count(vehicle_count) AS v_n
    FROM p GROUP BY d, a, c
)
SELECT d AS analysis_day, a AS area, c AS weather_condition,
    CAST(tm AS BIGINT) AS traffic_measurements, CAST(wm AS BIGINT) AS weather_measurements,
    CASE WHEN t_n > 0 THEN sign(t_sum) * ((2 * CAST(abs(t_sum) * 1000 AS HUGEINT) + 10 * t_n) // (20 * t_n)) / 100.0 END
        AS avg_temperature,
    CASE WHEN s_n > 0 THEN sign(s_sum) * ((2 * CAST(abs(s_sum) * 1000 AS HUGEINT) + 10 * s_n) // (20 * s_n)) / 100.0 END
        AS avg_traffic_speed,
    total_accidents,
    CASE WHEN v_n > 0 THEN sign(v_sum) * ((2 * CAST(abs(v_sum) * 1000 AS HUGEINT) + 10 * v_n) // (20 * v_n)) / 100.0 END
        AS avg_vehicle_count
FROM g WHERE tm > 0
