-- Clean weather figures per day and condition; the mean temperature is not rounded.
SELECT date_trunc('day', date_time) AS day,
       weather_condition,
       count(*) AS readings,
       count(DISTINCT weather_id) AS distinct_ids,
       avg(temperature_c) AS avg_temperature,
       sum(rain_mm) AS total_rain,
       max(wind_speed_kmh) AS max_wind,
       min(visibility_m) AS min_visibility
FROM clean_weather
GROUP BY 1, 2
