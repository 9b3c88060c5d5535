-- uses: state_days
WITH weeks AS (
    SELECT state_code, date_trunc('week', report_date) AS monday,
        sum(currently_hospitalized) AS patients,
        percent_rank() OVER (PARTITION BY monday ORDER BY avg(currently_hospitalized) DESC) AS share
    FROM state_days
    WHERE currently_hospitalized IS NOT NULL
    GROUP BY state_code, monday
), people AS (
    SELECT upper(state) AS state_code, arg_max(population, estimate_id) AS population
    FROM state_population
    WHERE population > 0
    GROUP BY state_code
)
SELECT state_code, count(*) AS weeks, count(*) FILTER (share <= 0.1) AS weeks_in_top_tenth,
    avg(share) AS avg_share_with_more, sum(patients)::BIGINT AS patient_days, population,
    sum(patients) * 1e6 / population AS patient_days_per_million
FROM weeks LEFT JOIN people USING (state_code)
GROUP BY state_code, population
