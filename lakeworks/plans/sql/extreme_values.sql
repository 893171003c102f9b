-- The five lowest and five highest humidity values; NULL sorts after every value on both sides.
WITH counted AS (SELECT humidity AS value, count(*) AS occurrences FROM raw_weather GROUP BY 1)
SELECT * FROM (SELECT 'lowest' AS side, row_number() OVER (ORDER BY value ASC NULLS LAST) AS rank, * FROM counted) WHERE rank <= 5
UNION ALL
SELECT * FROM (SELECT 'highest', row_number() OVER (ORDER BY value DESC NULLS LAST) AS rank, * FROM counted) WHERE rank <= 5
