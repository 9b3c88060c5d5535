SELECT location,
    row_number() OVER (PARTITION BY location ORDER BY date DESC, id DESC)::INT AS place,
    id, date, new_cases, new_deaths, people_vaccinated_per_hundred
FROM global_epidemiology
QUALIFY place <= 10
