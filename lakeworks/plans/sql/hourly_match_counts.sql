-- Weather readings in the hour of each traffic reading.
SELECT t.row_seq, date_trunc('hour', t.date_time) AS hour, count(w.row_seq) AS weather_matches,
       count(DISTINCT w.weather_id) AS distinct_weather_ids
FROM clean_traffic t
LEFT JOIN clean_weather w ON t.city = w.city AND date_trunc('hour', t.date_time) = date_trunc('hour', w.date_time)
GROUP BY 1, 2
