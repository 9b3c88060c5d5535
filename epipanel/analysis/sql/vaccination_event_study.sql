-- uses: country_days
WITH thresholds AS (
    SELECT country_name, min(report_date) AS reached
    FROM country_days
    WHERE vaccinated_pct >= 50
    GROUP BY country_name
)
SELECT floor((report_date - reached) / 7)::INT AS week, count(DISTINCT country_name) AS countries,
    count(*) AS reports, sum(greatest(d.new_deaths, 0))::BIGINT AS new_deaths,
    1000000 * sum(greatest(d.new_deaths, 0)) / sum(population) AS daily_deaths_per_million
FROM country_days d JOIN thresholds USING (country_name)
WHERE d.new_deaths IS NOT NULL AND population > 0
GROUP BY week
