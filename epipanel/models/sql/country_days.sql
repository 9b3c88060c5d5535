SELECT * RENAME (
    location AS country_name, date AS report_date, people_vaccinated_per_hundred AS vaccinated_pct
)
FROM global_epidemiology
WHERE year(date) >= 2020 AND continent IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY location, date)
