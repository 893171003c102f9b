-- Clean weather figures per city, hour and condition; the mean temperature is not rounded.
SELECT city,
       date_trunc('hour', date_time) AS hour,
       weather_condition,
       count(*) AS readings,
       avg(temperature_c) AS avg_temperature,
       sum(rain_mm) AS total_rain
FROM clean_weather
GROUP BY 1, 2, 3
