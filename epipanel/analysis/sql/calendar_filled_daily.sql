-- uses: country_days, dim_country, dim_date
SELECT c.country_name, date_day AS report_date, id IS NOT NULL AS reported,
    greatest(d.new_cases, 0) AS new_cases,
    last_value(d.total_cases IGNORE NULLS) OVER in_time AS total_cases,
    last_value(d.total_deaths IGNORE NULLS) OVER in_time AS total_deaths,
    last_value(d.vaccinated_pct IGNORE NULLS) OVER in_time AS vaccinated_pct,
    avg(greatest(d.new_cases, 0)) OVER (in_time ROWS 6 PRECEDING) AS new_cases_7day_avg
FROM dim_country c
JOIN dim_date ON date_day BETWEEN first_reported_date AND last_reported_date
LEFT JOIN country_days d ON d.country_name = c.country_name AND d.report_date = date_day
WINDOW in_time AS (PARTITION BY c.country_name ORDER BY date_day)
