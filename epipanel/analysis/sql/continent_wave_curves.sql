-- uses: country_days
SELECT continent, date_trunc('week', report_date)::DATE AS week_start,
    count(DISTINCT country_name) AS countries, count(*) AS reports,
    sum(greatest(d.new_cases, 0))::BIGINT AS new_cases,
    1000000 * sum(greatest(d.new_cases, 0)) / sum(population) AS daily_cases_per_million,
    row_number() OVER (PARTITION BY continent ORDER BY daily_cases_per_million DESC, week_start) = 1
        AS is_peak
FROM country_days d
WHERE d.new_cases IS NOT NULL AND population > 0
GROUP BY continent, week_start
