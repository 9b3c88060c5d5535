SELECT count(*) AS total_rows, total_rows - count(new_cases) AS null_new_cases,
    total_rows - count(new_deaths) AS null_new_deaths,
    total_rows - count(location) AS null_location,
    total_rows - count(date) AS null_date
FROM global_epidemiology
