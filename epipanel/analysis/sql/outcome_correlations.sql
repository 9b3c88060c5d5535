-- uses: dim_country
WITH questions AS (
    SELECT factor, unnest(['deaths_per_million', 'case_fatality_rate_pct']) AS outcome
    FROM (VALUES ('gdp_per_capita'), ('median_age'), ('peak_vaccinated_pct')) factors(factor)
), countries AS (
    SELECT gdp_per_capita, median_age, peak_vaccinated_pct,
        if(population > 0, 1e6 * peak_total_deaths / population, NULL) AS deaths_per_million,
        if(peak_total_cases > 0, 1e2 * peak_total_deaths / peak_total_cases, NULL)
            AS case_fatality_rate_pct
    FROM dim_country
), ranked AS (
    SELECT *,
        (rank() OVER by_x + count(*) OVER by_x) / 2 AS x_rank,
        (rank() OVER by_y + count(*) OVER by_y) / 2 AS y_rank
    FROM countries
    UNPIVOT (x FOR factor IN (gdp_per_capita, median_age, peak_vaccinated_pct))
    UNPIVOT (y FOR outcome IN (deaths_per_million, case_fatality_rate_pct))
    WINDOW by_x AS (PARTITION BY factor, outcome ORDER BY x),
        by_y AS (PARTITION BY factor, outcome ORDER BY y)
)
SELECT factor, outcome, count(x) AS countries,
    if(count(x) >= 3 AND min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
    if(pearson IS NULL, NULL, corr(x_rank, y_rank)) AS spearman
FROM questions LEFT JOIN ranked USING (factor, outcome)
GROUP BY factor, outcome
