-- The season of the event month beside the stated one.
WITH timed AS (
    SELECT row_seq, season,
           coalesce(
               CASE WHEN regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                    THEN try_strptime(date_time, '%Y-%m-%d %H:%M:%S') END,
               CASE WHEN regexp_full_match(date_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
                    THEN try_strptime(date_time, '%d/%m/%Y %H:%M') END,
               CASE WHEN regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                    THEN try_strptime(date_time, '%Y-%m-%dT%H:%M:%S') END,
               CASE WHEN regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
                    THEN try_strptime(date_time, '%Y-%m-%dT%H:%M') END) AS event_time
    FROM raw_weather
), named AS (
    SELECT *, CASE WHEN month(event_time) IN (3, 4, 5) THEN 'Spring' WHEN month(event_time) IN (6, 7, 8) THEN 'Summer'
                   WHEN month(event_time) IN (9, 10, 11) THEN 'Autumn' ELSE 'Winter' END AS derived_season
    FROM timed WHERE event_time IS NOT NULL
)
SELECT row_seq, event_time, season, derived_season, season IS NOT DISTINCT FROM derived_season AS agrees FROM named
