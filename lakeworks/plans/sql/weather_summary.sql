-- Climate per city and season over silver weather; exact sums rounded half away from zero.
WITH g AS (
    SELECT city, coalesce(season, 'Unknown') AS season, count(*) AS n,
           sum(CAST(temperature_c AS DECIMAL(18,3))) AS t_sum, count(temperature_c) AS t_n,
           sum(CAST(coalesce(humidity, 0) AS DECIMAL(18,3))) AS h_sum,
           sum(CAST(coalesce(rain_mm, 0) AS DECIMAL(18,3))) AS r_sum
    FROM clean_weather GROUP BY ALL
), c AS (
    SELECT city, season, cond, row_number() OVER (PARTITION BY city, season ORDER BY k DESC, cond) AS rk
    FROM (SELECT city, coalesce(season, 'Unknown') AS season, coalesce(weather_condition, 'Unknown') AS cond,
                 count(*) AS k FROM clean_weather GROUP BY ALL)
)
SELECT g.city, g.season, g.n AS records_count,
    CASE WHEN t_n > 0 THEN sign(t_sum) * ((2 * CAST(abs(t_sum) * 1000 AS HUGEINT) + 10 * t_n) // (20 * t_n)) / 100.0 END
        AS avg_temperature,
    sign(h_sum) * ((2 * CAST(abs(h_sum) * 1000 AS HUGEINT) + 10 * n) // (20 * n)) / 100.0 AS avg_humidity,
    sign(r_sum) * ((2 * CAST(abs(r_sum) * 1000 AS HUGEINT) + 10) // 20) / 100.0 AS total_rainfall,
    c.cond AS most_common_condition
FROM g JOIN c ON g.city = c.city AND g.season = c.season AND c.rk = 1
