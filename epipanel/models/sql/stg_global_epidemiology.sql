SELECT id, location AS country_name, continent, date AS report_date,
    if(new_cases > 0, new_cases, 0) AS new_cases,
    if(new_deaths > 0, new_deaths, 0) AS new_deaths,
    total_cases, total_deaths, new_cases_per_million, new_deaths_per_million, total_vaccinations,
    people_vaccinated_per_hundred AS vaccinated_pct, population, gdp_per_capita, median_age
FROM global_epidemiology
WHERE year(date) >= 2020 AND continent IS NOT NULL
