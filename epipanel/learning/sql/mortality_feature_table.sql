-- uses: country_days
WITH months AS (
    SELECT country_name, date_trunc('month', report_date) AS first_day, count(*) AS reports,
        avg(if(new_cases_per_million < 0, 0, new_cases_per_million)) AS cases,
        avg(if(new_deaths_per_million < 0, 0, new_deaths_per_million)) AS deaths,
        max(max(vaccinated_pct)) OVER (PARTITION BY country_name ORDER BY first_day) AS coverage,
        last(COLUMNS(['population', 'gdp_per_capita', 'median_age']) ORDER BY report_date)
    FROM country_days
    GROUP BY country_name, first_day
)
SELECT m.country_name, strftime(m.first_day, '%Y-%m') AS month, m.reports,
    m.cases AS cases_per_million, m.deaths AS deaths_per_million,
    earlier.cases AS previous_cases_per_million, ifnull(m.coverage, 0) AS vaccinated_pct,
    m.population, m.gdp_per_capita, m.median_age, later.deaths AS next_deaths_per_million
FROM months m
LEFT JOIN months earlier
    ON earlier.country_name = m.country_name AND earlier.first_day = m.first_day - INTERVAL 1 MONTH
LEFT JOIN months later
    ON later.country_name = m.country_name AND later.first_day = m.first_day + INTERVAL 1 MONTH
