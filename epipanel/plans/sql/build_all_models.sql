-- uses: stg_global_epidemiology, stg_us_state_tracking, stg_country_summary, int_country_daily
-- uses: int_us_state_daily, dim_country, dim_date, fct_country_daily, fct_map_spread
-- uses: fct_wave_peaks, fct_continent_summary, fct_gdp_outcomes, fct_vaccination_impact
-- uses: fct_us_state_severity, fct_us_regional_summary, fct_country_vulnerability_index
-- uses: fct_wave_response_speed, fct_early_warning_signals, fct_pandemic_scorecard
-- uses: fct_vulnerability_validation
SELECT model, ifnull(MAP {'stg': 'staging', 'int': 'intermediate'}[model[:3]], 'marts') AS layer,
    row_count
FROM (VALUES
    ('stg_global_epidemiology', (SELECT count(*) FROM stg_global_epidemiology)),
    ('stg_us_state_tracking', (SELECT count(*) FROM stg_us_state_tracking)),
    ('stg_country_summary', (SELECT count(*) FROM stg_country_summary)),
    ('int_country_daily', (SELECT count(*) FROM int_country_daily)),
    ('int_us_state_daily', (SELECT count(*) FROM int_us_state_daily)),
    ('dim_country', (SELECT count(*) FROM dim_country)),
    ('dim_date', (SELECT count(*) FROM dim_date)),
    ('fct_country_daily', (SELECT count(*) FROM fct_country_daily)),
    ('fct_map_spread', (SELECT count(*) FROM fct_map_spread)),
    ('fct_wave_peaks', (SELECT count(*) FROM fct_wave_peaks)),
    ('fct_continent_summary', (SELECT count(*) FROM fct_continent_summary)),
    ('fct_gdp_outcomes', (SELECT count(*) FROM fct_gdp_outcomes)),
    ('fct_vaccination_impact', (SELECT count(*) FROM fct_vaccination_impact)),
    ('fct_us_state_severity', (SELECT count(*) FROM fct_us_state_severity)),
    ('fct_us_regional_summary', (SELECT count(*) FROM fct_us_regional_summary)),
    ('fct_country_vulnerability_index', (SELECT count(*) FROM fct_country_vulnerability_index)),
    ('fct_wave_response_speed', (SELECT count(*) FROM fct_wave_response_speed)),
    ('fct_early_warning_signals', (SELECT count(*) FROM fct_early_warning_signals)),
    ('fct_pandemic_scorecard', (SELECT count(*) FROM fct_pandemic_scorecard)),
    ('fct_vulnerability_validation', (SELECT count(*) FROM fct_vulnerability_validation))
) sizes(model, row_count)
