-- Each clean traffic reading with the latest clean weather reading at or before its time.
WITH latest AS (
    SELECT * FROM clean_weather
    QUALIFY row_number() OVER (PARTITION BY city, date_time ORDER BY row_seq DESC) = 1
)
SELECT t.row_seq, t.date_time, t.area, t.vehicle_count, t.avg_speed_kmh, t.accident_count,
       t.congestion_level, t.road_condition,
       w.row_seq AS weather_row_seq,
       w.date_time AS weather_time,
       date_diff('second', w.date_time, t.date_time) AS weather_age_s,
       coalesce(w.weather_condition, 'Unknown') AS weather_condition,
       w.temperature_c, w.rain_mm, w.wind_speed_kmh
FROM clean_traffic t
ASOF LEFT JOIN latest w ON t.city = w.city AND t.date_time >= w.date_time
