-- The ten area-days with most accidents, ties to the earlier day, then the smaller area.
WITH days AS (
    SELECT CAST(date_trunc('day', date_time) AS TIMESTAMP) AS day, area,
           CAST(sum(accident_count) AS BIGINT) AS total_accidents, count(*) AS readings
    FROM clean_traffic GROUP BY 1, 2
)
SELECT row_number() OVER (ORDER BY total_accidents DESC, day, area) AS rank, * FROM days QUALIFY rank <= 10
