-- Clean weather figures per calendar month with the month's season; means not rounded.
SELECT month,
       CASE WHEN month(month) BETWEEN 3 AND 5 THEN 'Spring'
            WHEN month(month) BETWEEN 6 AND 8 THEN 'Summer'
            WHEN month(month) BETWEEN 9 AND 11 THEN 'Autumn'
            ELSE 'Winter' END AS season,
       readings, avg_temperature, min_temperature, max_temperature, avg_humidity, total_rain, rain_readings
FROM (
    SELECT date_trunc('month', date_time) AS month,
           count(*) AS readings,
           avg(temperature_c) AS avg_temperature,
           min(temperature_c) AS min_temperature,
           max(temperature_c) AS max_temperature,
           avg(humidity) AS avg_humidity,
           sum(rain_mm) AS total_rain,
           count(*) FILTER (WHERE weather_condition IN ('Rain', 'Storm')) AS rain_readings
    FROM clean_weather
    GROUP BY 1
) m
