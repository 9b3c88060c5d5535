-- uses: fct_map_spread
SELECT country_name, continent, strftime(report_date, '%Y-%m') AS month,
    round(sum((new_cases_7d_avg_per_million * 100)::HUGEINT) // count(*), -1) / 100
        AS avg_cases_per_million,
    sum(new_cases_per_million) AS total_cases_per_million
FROM fct_map_spread
WHERE report_date >= DATE '2020-03-01'
GROUP BY country_name, continent, month
