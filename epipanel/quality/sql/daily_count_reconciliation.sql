-- uses: country_days
WITH figures AS (
    SELECT country_name, report_date, 'new_cases' AS measure, new_cases AS n, total_cases AS total
    FROM country_days
    UNION ALL
    SELECT country_name, report_date, 'new_deaths', new_deaths, total_deaths FROM country_days
), compared AS (
    SELECT country_name, measure, greatest(now.n, 0) - greatest(now.total - was.total, 0) AS excess
    FROM figures now JOIN figures was USING (country_name, measure)
    WHERE was.report_date = now.report_date - 1 AND now.n + now.total + was.total IS NOT NULL
)
SELECT country_name, measure, count(*) AS days_compared,
    count(*) FILTER (excess <> 0) AS days_differing, sum(excess)::BIGINT AS net_excess
FROM compared
GROUP BY country_name, measure
