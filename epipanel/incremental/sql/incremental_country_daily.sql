-- uses: trailing_sums
WITH first_build AS (
    SELECT id, count(*) OVER last_seven AS size, sum(new_cases) OVER last_seven AS case_sum,
        sum(new_deaths) OVER last_seven AS death_sum
    FROM stg_global_epidemiology
    WHERE id IN (SELECT id FROM global_epidemiology WHERE created_at < TIMESTAMP '2022-07-01')
    WINDOW last_seven AS (PARTITION BY country_name ORDER BY report_date, id ROWS 6 PRECEDING)
)
SELECT id, country_name, report_date, if(was.size IS NULL, 'insert', 'update') AS action,
    now.case_sum / now.size AS new_cases_7d_avg, now.death_sum / now.size AS new_deaths_7d_avg
FROM trailing_sums now LEFT JOIN first_build was USING (id)
WHERE now.case_sum * was.size <> was.case_sum * now.size
    OR now.death_sum * was.size <> was.death_sum * now.size
    OR was.size IS NULL
