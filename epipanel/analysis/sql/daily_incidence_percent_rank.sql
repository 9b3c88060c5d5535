-- uses: stg_global_epidemiology
SELECT id, country_name, report_date,
    percent_rank() OVER (ORDER BY new_cases_per_million NULLS LAST) AS cases_rank,
    percent_rank() OVER (ORDER BY ifnull(new_deaths_per_million, 0) DESC) AS deaths_rank
FROM stg_global_epidemiology
