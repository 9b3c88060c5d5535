-- uses: dim_country
SELECT continent, income_bucket, count(*) AS num_countries,
    sum(population)::BIGINT AS total_population,
    sum(peak_total_cases)::BIGINT AS total_cases, sum(peak_total_deaths)::BIGINT AS total_deaths,
    round(total_deaths::HUGEINT * 10000000 // if(total_cases > 0, total_cases, NULL), -1) / 1e5
        AS pooled_rate,
    avg(peak_vaccinated_pct) AS avg_peak_vaccinated_pct, avg(gdp_per_capita) AS avg_gdp_per_capita
FROM dim_country
GROUP BY GROUPING SETS (continent, income_bucket)
