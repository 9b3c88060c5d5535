-- uses: country_days
WITH starts AS (
    SELECT *, {'c': continent, 'p': population, 'g': gdp_per_capita, 'a': median_age} AS attributes
    FROM country_days
    QUALIFY attributes IS DISTINCT FROM
        lag(attributes) OVER (PARTITION BY country_name ORDER BY report_date)
)
SELECT country_name, (row_number() OVER in_time)::INT AS version, continent, population,
    gdp_per_capita, median_age, report_date AS valid_from,
    lead(report_date) OVER in_time AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW in_time AS (PARTITION BY country_name ORDER BY report_date)
