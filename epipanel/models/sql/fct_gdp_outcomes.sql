-- uses: pooled_outcomes
SELECT income_bucket, num_countries, total_population, avg_gdp_per_capita, total_cases,
    total_deaths, pooled_rate AS income_bucket_cfr_pct, avg_peak_vaccinated_pct
FROM pooled_outcomes
WHERE continent IS NULL
