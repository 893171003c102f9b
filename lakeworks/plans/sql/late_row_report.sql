-- Readings more than an hour behind the latest event time that arrived before them.
WITH timed AS (
    SELECT DISTINCT row_seq,
           coalesce(
               CASE WHEN regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                    THEN try_strptime(date_time, '%Y-%m-%d %H:%M:%S') END,
               CASE WHEN regexp_full_match(date_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
                    THEN try_strptime(date_time, '%d/%m/%Y %H:%M') END,
               CASE WHEN regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                    THEN try_strptime(date_time, '%Y-%m-%dT%H:%M:%S') END,
               CASE WHEN regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
                    THEN try_strptime(date_time, '%Y-%m-%dT%H:%M') END) AS event_time
    FROM raw_traffic
), seen AS (
    SELECT *, max(event_time) OVER (ORDER BY row_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen
    FROM timed WHERE event_time IS NOT NULL
)
SELECT *, CAST(epoch(max_seen) - epoch(event_time) AS BIGINT) AS lateness_s FROM seen WHERE epoch(max_seen) - epoch(event_time) > 3600
