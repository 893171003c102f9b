-- Every raw label text with its number of rows, NULL as its own bucket.
SELECT 'area' AS column_name, area AS value, count(*) AS occurrences FROM raw_traffic GROUP BY 2
UNION ALL SELECT 'congestion_level', congestion_level, count(*) FROM raw_traffic GROUP BY 2
UNION ALL SELECT 'road_condition', road_condition, count(*) FROM raw_traffic GROUP BY 2
UNION ALL SELECT 'city', city, count(*) FROM raw_traffic GROUP BY 2
