-- uses: stg_global_epidemiology, stg_us_state_tracking, stg_country_summary, int_country_daily
-- uses: int_us_state_daily
WITH findings(model, rows_checked, finding) AS (
    SELECT 'stg_global_epidemiology', count(*), unnest([
        ('country_name', 'not_null', count(*) - count(country_name)),
        ('continent', 'not_null', count(*) - count(continent)),
        ('report_date', 'not_null', count(*) - count(report_date)),
        ('new_cases', 'non_negative', count(*) FILTER (new_cases < 0)),
        ('new_deaths', 'non_negative', count(*) FILTER (new_deaths < 0)),
        ('continent', 'accepted_values', count(DISTINCT continent) FILTER (
            continent NOT IN (
                'Africa', 'Asia', 'Europe', 'North America', 'Oceania', 'South America'
            )
        ))
    ]) FROM stg_global_epidemiology
    UNION ALL
    SELECT 'stg_us_state_tracking', count(*), unnest([
        ('state_code', 'not_null', count(*) - count(state_code)),
        ('report_date', 'not_null', count(*) - count(report_date))
    ]) FROM stg_us_state_tracking
    UNION ALL
    SELECT 'stg_country_summary', count(*), unnest([
        ('country_name', 'unique', len([n FOR n IN map_values(histogram(country_name)) IF n > 1])),
        ('country_name', 'not_null', count(*) - count(country_name))
    ]) FROM stg_country_summary
    UNION ALL
    SELECT 'int_country_daily', count(*), unnest([
        ('country_name', 'not_null', count(*) - count(country_name)),
        ('report_date', 'not_null', count(*) - count(report_date))
    ]) FROM int_country_daily
    UNION ALL
    SELECT 'int_us_state_daily', count(*), unnest([
        ('state_code', 'not_null', count(*) - count(state_code)),
        ('report_date', 'not_null', count(*) - count(report_date))
    ]) FROM int_us_state_daily
)
SELECT model, finding[1] AS column_name, finding[2] AS test, rows_checked,
    ifnull(finding[3], 0) AS failures, failures = 0 AS passed
FROM findings
