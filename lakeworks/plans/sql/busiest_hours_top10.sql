-- The ten hours with most readings, ties to the earlier hour.
WITH hours AS (
    SELECT date_trunc('hour', date_time) AS hour, count(*) AS readings, CAST(sum(vehicle_count) AS BIGINT) AS total_vehicles
    FROM clean_traffic GROUP BY 1
)
SELECT row_number() OVER (ORDER BY readings DESC, hour) AS rank, * FROM hours QUALIFY rank <= 10
