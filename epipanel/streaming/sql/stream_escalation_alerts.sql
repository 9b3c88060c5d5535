-- uses: country_days
WITH levels AS (
    SELECT country_name, report_date, sum(greatest(new_cases, 0)) OVER week AS cases,
        count(*) OVER week AS days
    FROM country_days
    WINDOW week AS (PARTITION BY country_name ORDER BY report_date RANGE 6 PRECEDING)
)
SELECT now.country_name, now.report_date AS alert_date, was.cases / was.days AS level_before,
    now.cases / now.days AS level_now, level_now / level_before AS multiplier
FROM levels now
JOIN levels was ON was.country_name = now.country_name AND was.report_date = now.report_date - 13
WHERE was.cases > 5 * was.days AND now.cases * was.days >= 10 * was.cases * now.days
