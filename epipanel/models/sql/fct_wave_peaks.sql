-- uses: trailing_sums
SELECT DISTINCT ON (country_name)
    md5(country_name) AS country_sk, country_name, continent, report_date AS peak_date,
    strftime(report_date, '%Y-%m') AS peak_year_month,
    round(case_sum * 1000 // size, -1) / 1e3 AS peak_new_cases_7d_avg
FROM trailing_sums
ORDER BY mean_420ths DESC, report_date, id
