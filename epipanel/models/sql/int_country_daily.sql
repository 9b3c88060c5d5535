-- Ratios are rounded exactly: divided as whole numbers to one more digit, which is then rounded.
-- uses: trailing_sums
SELECT id, country_name, continent, report_date, new_cases, new_deaths, total_cases, total_deaths,
    total_vaccinations, vaccinated_pct, population, gdp_per_capita, median_age,
    case_sum / size AS new_cases_7d_avg,
    death_sum / size AS new_deaths_7d_avg,
    strftime(report_date, '%Y-%m') AS year_month,
    round(total_deaths::HUGEINT * 10000000 // if(total_cases > 0, total_cases, NULL), -1) / 1e5
        AS running_cfr_pct
FROM trailing_sums
