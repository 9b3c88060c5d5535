-- uses: state_days
SELECT now.state_code, now.report_date, was.report_date AS previous_date,
    now.cumulative_positive_tests, now.cumulative_deaths,
    now.cumulative_positive_tests - was.cumulative_positive_tests AS new_positive_tests,
    now.cumulative_deaths - was.cumulative_deaths AS new_deaths
FROM state_days now
ASOF LEFT JOIN state_days was
    ON now.state_code = was.state_code AND now.report_date > was.report_date
