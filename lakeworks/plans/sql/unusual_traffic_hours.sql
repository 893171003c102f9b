-- Hours whose mean vehicle count is more than three deviations from that of their peers.
WITH hours AS (
  SELECT area, date_trunc('hour', date_time) AS hour, count(*) AS readings, avg(vehicle_count) AS avg_vehicles
  FROM clean_traffic GROUP BY ALL
), peers AS (
  SELECT area, dayofweek(hour) AS weekday, hour(hour) AS clock, avg(avg_vehicles) AS usual_vehicles, stddev_pop(avg_vehicles) AS spread
  FROM hours GROUP BY ALL HAVING min(avg_vehicles) < max(avg_vehicles)
)
SELECT h.area, h.hour, readings, avg_vehicles, usual_vehicles, (avg_vehicles - usual_vehicles) / spread AS deviation
FROM hours h JOIN peers p ON h.area IS NOT DISTINCT FROM p.area AND dayofweek(h.hour) = weekday AND hour(h.hour) = clock
WHERE abs(avg_vehicles - usual_vehicles) > 3 * spread
