-- Each clean weather row once per clean traffic row of the same second and city, at least once.
SELECT w.*
FROM clean_weather w
LEFT JOIN (SELECT date_time, city FROM clean_traffic) t ON w.date_time = t.date_time AND w.city = t.city
