-- uses: stg_global_epidemiology, dim_country
SELECT c.continent, income_bucket, year(report_date) || '-Q' || quarter(report_date) AS quarter,
    count(DISTINCT country_name) AS countries, count(*) AS reports,
    sum(s.new_cases)::BIGINT AS new_cases, sum(s.new_deaths)::BIGINT AS new_deaths,
    100 * sum(s.new_deaths) / nullif(sum(s.new_cases), 0) AS deaths_per_100_cases
FROM stg_global_epidemiology s JOIN dim_country c USING (country_name)
GROUP BY CUBE (c.continent, income_bucket, quarter)
HAVING reports > 0
