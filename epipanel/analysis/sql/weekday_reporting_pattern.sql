-- uses: stg_global_epidemiology, dim_country, dim_date
SELECT income_bucket, year, day_name, is_weekend, count(*) AS reports,
    count(*) FILTER (s.new_cases = 0) AS zero_reports, sum(s.new_cases)::BIGINT AS new_cases,
    sum(s.new_cases) / nullif(sum(sum(s.new_cases)) OVER (PARTITION BY income_bucket, year), 0)
        AS share_of_cases
FROM stg_global_epidemiology s
JOIN dim_country USING (country_name)
JOIN dim_date ON date_day = report_date
GROUP BY income_bucket, year, day_name, is_weekend
