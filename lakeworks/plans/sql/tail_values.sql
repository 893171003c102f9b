-- The end of the ascending frequency table of vehicle counts, NULL last.
WITH counted AS (
    SELECT vehicle_count AS value, count(*) AS occurrences FROM raw_traffic GROUP BY 1
), placed AS (
    SELECT row_number() OVER (ORDER BY value NULLS LAST) AS place, count(*) OVER () AS entries, * FROM counted
)
SELECT place - greatest(entries - 5, 0) AS position, value, occurrences FROM placed WHERE place > entries - 5
