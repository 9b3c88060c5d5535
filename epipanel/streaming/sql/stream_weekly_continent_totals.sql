WITH judged AS (
    SELECT *, date_trunc('week', date)::DATE AS week_start,
        created_at::DATE - week_start >= 21 AS is_late,
        NOT is_late AND id = max(id) OVER (PARTITION BY location, date, is_late) AS is_counted
    FROM global_epidemiology
    WHERE year(date) >= 2020 AND continent IS NOT NULL
)
SELECT continent, week_start, count(*) FILTER (is_counted) AS reports,
    sum(if(is_counted AND new_cases > 0, new_cases, 0))::BIGINT AS new_cases,
    sum(if(is_counted AND new_deaths > 0, new_deaths, 0))::BIGINT AS new_deaths,
    count(*) FILTER (is_late) AS late_rows
FROM judged
WHERE is_late OR is_counted
GROUP BY continent, week_start
