-- Shares of High and Low congestion and mean speed per area and hour of the day.
SELECT area,
       CAST(hour(date_time) AS INTEGER) AS hour_of_day,
       count(*) AS readings,
       count(*) FILTER (WHERE congestion_level = 'High') / count(*) AS high_share,
       count(*) FILTER (WHERE congestion_level = 'Low') / count(*) AS low_share,
       avg(avg_speed_kmh) AS avg_speed
FROM clean_traffic
GROUP BY 1, 2
