-- Clean traffic readings and distinct reading ids per day and area.
SELECT date_trunc('day', date_time) AS day,
       area,
       count(*) AS readings,
       count(DISTINCT traffic_id) AS distinct_ids
FROM clean_traffic
GROUP BY 1, 2
