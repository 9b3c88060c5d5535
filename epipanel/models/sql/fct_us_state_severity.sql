-- uses: stg_us_state_tracking
SELECT state_code, min(report_date) AS first_reported_date, max(report_date) AS last_reported_date,
    max(COLUMNS('currently_.*|cumulative_deaths')) AS 'peak_\0',
    max(cumulative_positive_tests) AS peak_cumulative_positive,
    max(COLUMNS('cumulative_total_tests|positive_test_rate')) AS 'peak_\0'
FROM stg_us_state_tracking
GROUP BY state_code
