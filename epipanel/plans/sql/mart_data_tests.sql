-- uses: dim_country, dim_date, fct_country_daily, fct_map_spread, fct_wave_peaks
-- uses: fct_continent_summary, fct_gdp_outcomes, fct_vaccination_impact, fct_us_state_severity
-- uses: fct_country_vulnerability_index, fct_wave_response_speed, fct_early_warning_signals
WITH findings(model, rows_checked, finding) AS (
    SELECT 'dim_country', count(*), unnest([
        ('country_sk', 'unique', len([n FOR n IN map_values(histogram(country_sk)) IF n > 1])),
        ('country_sk', 'not_null', count(*) - count(country_sk)),
        ('country_name', 'unique', len([n FOR n IN map_values(histogram(country_name)) IF n > 1])),
        ('country_name', 'not_null', count(*) - count(country_name)),
        ('continent', 'not_null', count(*) - count(continent)),
        ('income_bucket', 'accepted_values', count(DISTINCT income_bucket) FILTER (
            income_bucket NOT IN (
                'Low income', 'Lower-middle', 'Upper-middle', 'High income', 'Unknown'
            )
        ))
    ]) FROM dim_country
    UNION ALL
    SELECT 'dim_date', count(*), unnest([
        ('date_day', 'unique', len([n FOR n IN map_values(histogram(date_day)) IF n > 1])),
        ('date_day', 'not_null', count(*) - count(date_day))
    ]) FROM dim_date
    UNION ALL
    SELECT 'fct_country_daily', count(*), unnest([
        ('country_sk', 'not_null', count(*) - count(country_sk)),
        ('report_date', 'not_null', count(*) - count(report_date)),
        ('country_sk', 'relationships', count(country_sk) FILTER (
            country_sk NOT IN (SELECT country_sk FROM dim_country)
        ))
    ]) FROM fct_country_daily
    UNION ALL
    SELECT 'fct_map_spread', count(*), unnest([
        ('country_name', 'not_null', count(*) - count(country_name)),
        ('continent', 'not_null', count(*) - count(continent)),
        ('report_date', 'not_null', count(*) - count(report_date))
    ]) FROM fct_map_spread
    UNION ALL
    SELECT 'fct_wave_peaks', count(*), unnest([
        ('country_sk', 'unique', len([n FOR n IN map_values(histogram(country_sk)) IF n > 1])),
        ('country_sk', 'not_null', count(*) - count(country_sk)),
        ('country_sk', 'relationships', count(country_sk) FILTER (
            country_sk NOT IN (SELECT country_sk FROM dim_country)
        ))
    ]) FROM fct_wave_peaks
    UNION ALL
    SELECT 'fct_continent_summary', count(*), unnest([
        ('continent', 'unique', len([n FOR n IN map_values(histogram(continent)) IF n > 1])),
        ('continent', 'not_null', count(*) - count(continent))
    ]) FROM fct_continent_summary
    UNION ALL
    SELECT 'fct_gdp_outcomes', count(*), unnest([
        ('income_bucket', 'unique',
            len([n FOR n IN map_values(histogram(income_bucket)) IF n > 1])),
        ('income_bucket', 'not_null', count(*) - count(income_bucket))
    ]) FROM fct_gdp_outcomes
    UNION ALL
    SELECT 'fct_vaccination_impact', count(*), unnest([
        ('country_sk', 'unique', len([n FOR n IN map_values(histogram(country_sk)) IF n > 1])),
        ('country_sk', 'not_null', count(*) - count(country_sk)),
        ('country_sk', 'relationships', count(country_sk) FILTER (
            country_sk NOT IN (SELECT country_sk FROM dim_country)
        ))
    ]) FROM fct_vaccination_impact
    UNION ALL
    SELECT 'fct_us_state_severity', count(*), unnest([
        ('state_code', 'unique', len([n FOR n IN map_values(histogram(state_code)) IF n > 1])),
        ('state_code', 'not_null', count(*) - count(state_code))
    ]) FROM fct_us_state_severity
    UNION ALL
    SELECT 'fct_country_vulnerability_index', count(*), unnest([
        ('country_name', 'unique', len([n FOR n IN map_values(histogram(country_name)) IF n > 1])),
        ('country_name', 'not_null', count(*) - count(country_name)),
        ('vulnerability_tier', 'accepted_values', count(DISTINCT vulnerability_tier) FILTER (
            vulnerability_tier NOT IN (
                'Low', 'Medium', 'High', 'Critical'
            )
        ))
    ]) FROM fct_country_vulnerability_index
    UNION ALL
    SELECT 'fct_wave_response_speed', count(*), unnest([
        ('country_name', 'unique', len([n FOR n IN map_values(histogram(country_name)) IF n > 1])),
        ('country_name', 'not_null', count(*) - count(country_name))
    ]) FROM fct_wave_response_speed
    UNION ALL
    SELECT 'fct_early_warning_signals', count(*), unnest([
        ('country_name', 'unique', len([n FOR n IN map_values(histogram(country_name)) IF n > 1])),
        ('country_name', 'not_null', count(*) - count(country_name)),
        ('initial_spread_tier', 'accepted_values', count(DISTINCT initial_spread_tier) FILTER (
            initial_spread_tier NOT IN (
                'Slow (< 2x in 14 days)', 'Moderate (2-5x in 14 days)',
                'Rapid (5-10x in 14 days)', 'Explosive (≥10x in 14 days)'
            )
        ))
    ]) FROM fct_early_warning_signals
)
SELECT model, finding[1] AS column_name, finding[2] AS test, rows_checked,
    ifnull(finding[3], 0) AS failures, failures = 0 AS passed
FROM findings
