-- Raw weather measures as numbers inside their plausible ranges.
WITH numbers AS (
    SELECT *, CASE WHEN regexp_full_match(trim(visibility_m), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                   THEN trunc(CAST(trim(visibility_m) AS DOUBLE)) END AS metres
    FROM raw_weather
)
SELECT row_seq,
       CASE WHEN temperature_c IS NOT NULL THEN least(greatest(temperature_c, 5), 35) END AS temperature_c,
       CASE WHEN humidity IS NOT NULL THEN least(greatest(humidity, 20), 100) END AS humidity,
       CASE WHEN rain_mm IS NOT NULL THEN least(greatest(rain_mm, 0), 100) END AS rain_mm,
       CASE WHEN wind_speed_kmh IS NOT NULL THEN least(greatest(wind_speed_kmh, 0), 80) END AS wind_speed_kmh,
       CAST(CASE WHEN metres IS NOT NULL THEN least(greatest(metres, 50), 50000) END AS BIGINT) AS visibility_m,
       CASE WHEN air_pressure_hpa IS NOT NULL THEN least(greatest(air_pressure_hpa, 950), 1050) END AS air_pressure_hpa
FROM numbers
