-- Silver traffic, stated directly: keep-first by window, then filters, medians and modes.
WITH firsts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY date_time, area, vehicle_count, avg_speed_kmh, accident_count,
                         congestion_level, road_condition, visibility_m, city
            ORDER BY row_seq) AS rn
        FROM raw_traffic)
    WHERE rn = 1
), timed AS (
    SELECT * REPLACE (coalesce(
        CASE WHEN regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(date_time, '%Y-%m-%d %H:%M:%S') END,
        CASE WHEN regexp_full_match(date_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
             THEN try_strptime(date_time, '%d/%m/%Y %H:%M') END,
        CASE WHEN regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(date_time, '%Y-%m-%dT%H:%M:%S') END,
        CASE WHEN regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
             THEN try_strptime(date_time, '%Y-%m-%dT%H:%M') END) AS date_time)
    FROM firsts
    WHERE traffic_id IS NOT NULL AND traffic_id <> -1
), kept AS (
    SELECT * REPLACE ('London' AS city,
        coalesce(array_to_string(list_transform(
            regexp_extract_all(regexp_replace(area, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), '(\p{L}+|\P{L}+)'),
            lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), ''),
            'Nan') AS area,
        CASE WHEN vehicle_count < 0 THEN 0 WHEN vehicle_count > 10000 THEN 10000 ELSE vehicle_count END AS vehicle_count,
        CASE WHEN isnan(avg_speed_kmh) THEN NULL WHEN avg_speed_kmh < 3 THEN 3.0 WHEN avg_speed_kmh > 120 THEN 120.0
             ELSE avg_speed_kmh END AS avg_speed_kmh,
        CASE WHEN accident_count < 0 THEN 0 WHEN accident_count > 20 THEN 20 ELSE accident_count END AS accident_count,
        CASE WHEN visibility_m < 50 THEN 50 WHEN visibility_m > 10000 THEN 10000 ELSE visibility_m END AS visibility_m)
    FROM timed
    WHERE date_time IS NOT NULL
      AND regexp_replace(coalesce(city, 'London'), '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') = 'London'
), stats AS (
    SELECT median(vehicle_count) AS m_vehicles, median(avg_speed_kmh) AS m_speed,
           median(accident_count) AS m_accidents, median(visibility_m) AS m_visibility
    FROM kept
), area_mode AS (
    SELECT area AS v FROM kept GROUP BY area ORDER BY count(*) DESC, area LIMIT 1
), congestion_mode AS (
    SELECT congestion_level AS v FROM kept WHERE congestion_level IS NOT NULL
    GROUP BY congestion_level ORDER BY count(*) DESC, congestion_level LIMIT 1
), road_mode AS (
    SELECT road_condition AS v FROM kept WHERE road_condition IS NOT NULL
    GROUP BY road_condition ORDER BY count(*) DESC, road_condition LIMIT 1
)
SELECT
    k.row_seq,
    k.traffic_id,
    CAST(k.date_time AS TIMESTAMP) AS date_time,
    CASE WHEN k.area IN ('Camden', 'Chelsea', 'Islington', 'Southwark', 'Kensington') THEN k.area
         ELSE (SELECT v FROM area_mode) END AS area,
    CAST(coalesce(k.vehicle_count, trunc(s.m_vehicles)) AS BIGINT) AS vehicle_count,
    CAST(coalesce(k.avg_speed_kmh, s.m_speed) AS DOUBLE) AS avg_speed_kmh,
    CAST(coalesce(k.accident_count, trunc(s.m_accidents)) AS BIGINT) AS accident_count,
    CASE WHEN k.congestion_level IN ('Low', 'Medium', 'High') THEN k.congestion_level
         ELSE (SELECT v FROM congestion_mode) END AS congestion_level,
    CASE WHEN k.road_condition IN ('Dry', 'Wet', 'Snowy', 'Damaged') THEN k.road_condition
         ELSE (SELECT v FROM road_mode) END AS road_condition,
    CAST(coalesce(k.visibility_m, trunc(s.m_visibility)) AS BIGINT) AS visibility_m,
    k.city
FROM kept k CROSS JOIN stats s
