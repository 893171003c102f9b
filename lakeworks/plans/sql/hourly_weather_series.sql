-- Every hour of a city, with gaps filled from the nearest hours that have readings.
WITH seen AS (
  SELECT city, date_trunc('hour', date_time) AS hour, * EXCLUDE (city) FROM clean_weather
), ranked AS (
  SELECT city, hour, weather_condition, row_number() OVER (PARTITION BY city, hour ORDER BY count(*) DESC, weather_condition) AS place
  FROM seen GROUP BY city, hour, weather_condition
), known AS (
  SELECT s.city, s.hour, count(*) AS n, avg(temperature_c) AS t, avg(humidity) AS h, avg(rain_mm) AS r, avg(wind_speed_kmh) AS w,
         any_value(k.weather_condition) AS c
  FROM seen s JOIN ranked k ON k.city = s.city AND k.hour = s.hour AND place = 1 GROUP BY s.city, s.hour
), every_hour AS (
  SELECT city, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM known GROUP BY city
), placed AS (
  SELECT e.city, e.hour, a.n, a.hour AS ha, b.hour AS hb, a.t AS ta, b.t AS tb, a.h AS h_a, b.h AS h_b, a.r AS ra, b.r AS rb,
         a.w AS wa, b.w AS wb, a.c AS ca, b.c AS cb,
         CASE WHEN a.hour = b.hour THEN 0 ELSE epoch(e.hour - a.hour) / epoch(b.hour - a.hour) END AS part
  FROM every_hour e ASOF JOIN known a ON a.city = e.city AND e.hour >= a.hour
       ASOF JOIN known b ON b.city = e.city AND e.hour <= b.hour
)
SELECT city, hour, CASE WHEN hour = ha THEN n ELSE 0 END AS readings, ta + (tb - ta) * part AS temperature_c,
       h_a + (h_b - h_a) * part AS humidity, ra + (rb - ra) * part AS rain_mm, wa + (wb - wa) * part AS wind_speed_kmh,
       CASE WHEN part <= 0.5 THEN ca ELSE cb END AS weather_condition
FROM placed
