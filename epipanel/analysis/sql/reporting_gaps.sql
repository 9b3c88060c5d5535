SELECT location AS country_name, date + 1 AS gap_start,
    lead(date) OVER (PARTITION BY location ORDER BY date) - 1 AS gap_end,
    (gap_end - date)::INT AS missing_days
FROM global_epidemiology
WHERE year(date) >= 2020 AND continent IS NOT NULL AND new_cases IS NOT NULL
QUALIFY missing_days > 0
