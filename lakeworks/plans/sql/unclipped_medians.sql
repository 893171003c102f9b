-- Medians of the raw measures, missing values left out.
WITH traffic AS (
  SELECT vehicle_count::DOUBLE AS vehicle_count, avg_speed_kmh, accident_count::DOUBLE AS accident_count,
         visibility_m::DOUBLE AS visibility_m
  FROM raw_traffic
), weather AS (
  SELECT temperature_c, humidity::DOUBLE AS humidity, rain_mm, wind_speed_kmh, air_pressure_hpa FROM raw_weather
), cells AS (
  SELECT 'raw_traffic' AS table_name, column_name, value
  FROM (UNPIVOT traffic ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL
  SELECT 'raw_weather', column_name, value
  FROM (UNPIVOT weather ON COLUMNS(*) INTO NAME column_name VALUE value)
)
SELECT table_name, column_name, count(*) AS non_null, median(value) AS median
FROM cells
GROUP BY table_name, column_name
