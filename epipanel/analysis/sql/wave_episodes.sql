-- uses: country_days
WITH high_weeks AS (
    SELECT country_name, date_trunc('week', report_date)::DATE AS monday,
        sum(greatest(new_cases, 0)) AS cases, 1000000 * cases / sum(population) AS level,
        lag(monday) OVER (PARTITION BY country_name ORDER BY monday) IS DISTINCT FROM monday - 7
            AS starts_run
    FROM country_days
    WHERE new_cases IS NOT NULL AND population > 0
    GROUP BY country_name, monday
    HAVING 1000000 * cases >= 50 * sum(population)
), runs AS (
    SELECT *, sum(starts_run::INT) OVER (PARTITION BY country_name ORDER BY monday) AS run
    FROM high_weeks
)
SELECT country_name, row_number() OVER (PARTITION BY country_name ORDER BY run)::INT AS wave,
    min(monday) AS first_week, max(monday) AS last_week, count(*) AS weeks,
    sum(cases)::BIGINT AS new_cases, first(monday ORDER BY level DESC, monday) AS peak_week,
    max(level) AS peak_level
FROM runs
GROUP BY country_name, run
HAVING weeks >= 3
