-- The ten most frequent ids and time texts of each feed; ties by value, NULL last.
WITH ids AS (
    SELECT 'raw_traffic' AS table_name, 'traffic_id' AS column_name, traffic_id AS v, count(*) AS n FROM raw_traffic GROUP BY 3
    UNION ALL SELECT 'raw_weather', 'weather_id', weather_id, count(*) FROM raw_weather GROUP BY 3
), texts AS (
    SELECT 'raw_traffic' AS table_name, 'date_time' AS column_name, date_time AS v, count(*) AS n FROM raw_traffic GROUP BY 3
    UNION ALL SELECT 'raw_weather', 'date_time', date_time, count(*) FROM raw_weather GROUP BY 3
), ranked AS (
    SELECT table_name, column_name, row_number() OVER (PARTITION BY table_name ORDER BY n DESC, v NULLS LAST) AS rank,
           CAST(v AS VARCHAR) AS value, n AS occurrences FROM ids
    UNION ALL
    SELECT table_name, column_name, row_number() OVER (PARTITION BY table_name ORDER BY n DESC, v NULLS LAST), v, n FROM texts
)
SELECT * FROM ranked WHERE rank <= 10
