SELECT row_number() OVER (ORDER BY date, id) AS place, id, date, new_cases_per_million,
    new_deaths_per_million
FROM global_epidemiology
WHERE location = 'Orvandia' AND year(date) >= 2021
