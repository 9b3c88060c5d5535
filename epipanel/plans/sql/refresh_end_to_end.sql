-- uses: reloaded_reports as global_epidemiology, fct_pandemic_scorecard
SELECT country_name, continent, income_bucket, case_fatality_rate_pct, COLUMNS('_score$'),
    pandemic_tier
FROM fct_pandemic_scorecard
