-- Each staged report with the size and the sums of its last seven rows. Its mean of cases is
-- also given exactly, in 420ths: every possible size divides 420.
-- uses: stg_global_epidemiology
SELECT *,
    count(*) OVER last_seven AS size,
    sum(new_cases) OVER last_seven AS case_sum,
    sum(new_deaths) OVER last_seven AS death_sum,
    case_sum * 420 // size AS mean_420ths
FROM stg_global_epidemiology
WINDOW last_seven AS (PARTITION BY country_name ORDER BY report_date, id ROWS 6 PRECEDING)
