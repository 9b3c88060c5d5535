-- uses: fct_early_warning_signals, fct_wave_response_speed
SELECT signal, label, count(*) AS countries,
    avg(peak_cases_per_million) AS avg_peak_cases_per_million,
    median(peak_cases_per_million) AS median_peak_cases_per_million,
    avg(case_fatality_rate_pct) AS avg_cfr_pct
FROM (FROM fct_early_warning_signals UNION ALL BY NAME FROM fct_wave_response_speed)
UNPIVOT (label FOR signal IN (initial_spread_tier, response_speed_bucket))
GROUP BY signal, label
