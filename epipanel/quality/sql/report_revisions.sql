-- uses: country_days
WITH first_reports AS (
    SELECT location AS country_name, date AS report_date, new_cases AS first_count,
        created_at::DATE AS first_stored
    FROM global_epidemiology
    WHERE continent IS NOT NULL
    QUALIFY id = min(id) OVER (PARTITION BY location, date)
)
SELECT country_name, count(*) AS days,
    count(*) FILTER (new_cases IS DISTINCT FROM first_count) AS revised_days,
    sum(new_cases - first_count)::BIGINT AS net_revision,
    max(abs(new_cases - first_count)) AS largest_revision,
    (max(created_at::DATE - first_stored) FILTER (new_cases IS DISTINCT FROM first_count))::INT
        AS longest_wait_days
FROM country_days JOIN first_reports USING (country_name, report_date)
GROUP BY country_name
