-- uses: continent_wave_curves
WITH matches AS (
    SELECT a.continent AS continent_a, b.continent AS continent_b,
        ((b.week_start - a.week_start) // 7)::INT AS lag_weeks,
        a.daily_cases_per_million AS x, b.daily_cases_per_million AS y
    FROM continent_wave_curves a
    JOIN continent_wave_curves b
        ON a.continent < b.continent
            AND b.week_start BETWEEN a.week_start - 56 AND a.week_start + 56
)
SELECT continent_a, continent_b, lag_weeks, count(*) AS weeks,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation,
    correlation IS NOT NULL AND row_number() OVER (
        PARTITION BY continent_a, continent_b ORDER BY correlation DESC NULLS LAST, lag_weeks
    ) = 1 AS is_best
FROM matches
GROUP BY continent_a, continent_b, lag_weeks
HAVING weeks >= 10
