-- The mean is taken in whole trillionths, so that a half is exactly a half.
-- uses: stg_global_epidemiology
SELECT id, country_name, continent, report_date,
    ifnull(s.new_cases_per_million, 0) AS new_cases_per_million,
    ifnull(s.new_deaths_per_million, 0) AS new_deaths_per_million,
    round(
        sum((ifnull(s.new_cases_per_million, 0)::VARCHAR::DECIMAL(24, 12) * 1000000000000)::HUGEINT)
            OVER last_seven // (count(*) OVER last_seven * 1000000000),
        -1
    ) / 1e3 AS new_cases_7d_avg_per_million,
    total_cases, total_deaths, population
FROM stg_global_epidemiology s
WINDOW last_seven AS (PARTITION BY country_name ORDER BY report_date, id ROWS 6 PRECEDING)
