SELECT location, continent, max(COLUMNS(['population', 'gdp_per_capita', 'median_age'])),
    max(total_cases) AS peak_total_cases, max(total_deaths) AS peak_total_deaths,
    round(peak_total_deaths::HUGEINT * 10000000 // nullif(peak_total_cases, 0), -1) / 1e5
        AS case_fatality_rate_pct,
    max(people_vaccinated_per_hundred) AS max_vaccination_pct,
    count(DISTINCT date) AS days_with_data,
    min(date) AS first_reported_date, max(date) AS last_reported_date
FROM global_epidemiology
GROUP BY location, continent
