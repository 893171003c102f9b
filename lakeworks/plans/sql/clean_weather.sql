-- Silver weather, stated directly: keep-first by window, filters, season, medians, repairs.
WITH firsts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY temperature_c, date_time, humidity, rain_mm, season, wind_speed_kmh,
                         visibility_m, weather_condition, air_pressure_hpa, city
            ORDER BY row_seq) AS rn
        FROM raw_weather)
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
    WHERE weather_id IS NOT NULL AND weather_id <> -1
), numbers AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(regexp_replace(visibility_m, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'),
                                    '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN trunc(CAST(regexp_replace(visibility_m, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS DOUBLE)) END AS visibility_m)
    FROM timed
    WHERE date_time IS NOT NULL
      AND regexp_replace(coalesce(city, 'London'), '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') = 'London'
), kept AS (
    SELECT * REPLACE ('London' AS city,
        CASE WHEN month(date_time) BETWEEN 3 AND 5 THEN 'Spring' WHEN month(date_time) BETWEEN 6 AND 8 THEN 'Summer'
             WHEN month(date_time) BETWEEN 9 AND 11 THEN 'Autumn' ELSE 'Winter' END AS season,
        CASE WHEN temperature_c < 5 THEN 5.0 WHEN temperature_c > 35 THEN 35.0 ELSE temperature_c END AS temperature_c,
        CASE WHEN humidity < 20 THEN 20 WHEN humidity > 100 THEN 100 ELSE humidity END AS humidity,
        CASE WHEN rain_mm < 0 THEN 0.0 WHEN rain_mm > 100 THEN 100.0 ELSE rain_mm END AS rain_mm,
        CASE WHEN wind_speed_kmh < 0 THEN 0.0 WHEN wind_speed_kmh > 80 THEN 80.0 ELSE wind_speed_kmh END AS wind_speed_kmh,
        CASE WHEN visibility_m < 50 THEN 50 WHEN visibility_m > 50000 THEN 50000 ELSE visibility_m END AS visibility_m,
        CASE WHEN air_pressure_hpa < 950 THEN 950.0 WHEN air_pressure_hpa > 1050 THEN 1050.0
             ELSE air_pressure_hpa END AS air_pressure_hpa,
        coalesce(array_to_string(list_transform(
            regexp_extract_all(regexp_replace(weather_condition, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), '(\p{L}+|\P{L}+)'),
            lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), ''),
            'Nan') AS weather_condition)
    FROM numbers
), stats AS (
    SELECT median(temperature_c) AS m_temp, median(humidity) AS m_hum, median(rain_mm) AS m_rain,
           median(wind_speed_kmh) AS m_wind, median(visibility_m) AS m_vis
    FROM kept
)
SELECT
    k.row_seq,
    k.weather_id,
    CAST(coalesce(k.temperature_c, s.m_temp) AS DOUBLE) AS temperature_c,
    CAST(k.date_time AS TIMESTAMP) AS date_time,
    CAST(coalesce(k.humidity, trunc(s.m_hum)) AS BIGINT) AS humidity,
    CAST(coalesce(k.rain_mm, s.m_rain) AS DOUBLE) AS rain_mm,
    k.season,
    CAST(coalesce(k.wind_speed_kmh, s.m_wind) AS DOUBLE) AS wind_speed_kmh,
    CAST(coalesce(k.visibility_m, trunc(s.m_vis)) AS BIGINT) AS visibility_m,
    CASE WHEN k.weather_condition IN ('Clear', 'Rain', 'Fog', 'Storm', 'Snow') THEN k.weather_condition
         ELSE 'Clear' END AS weather_condition,
    CAST(coalesce(k.air_pressure_hpa, 1000.0) AS DOUBLE) AS air_pressure_hpa,
    k.city
FROM kept k CROSS JOIN stats s
