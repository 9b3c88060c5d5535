SELECT id, upper(state) AS state_code, date AS report_date,
    ifnull(positive, 0) AS cumulative_positive_tests,
    ifnull(negative, 0) AS cumulative_negative_tests,
    hospitalized_currently AS currently_hospitalized,
    hospitalized_cumulative AS cumulative_hospitalized,
    in_icu_currently AS currently_in_icu,
    on_ventilator_currently AS currently_on_ventilator,
    ifnull(death, 0) AS cumulative_deaths,
    total_test_results AS cumulative_total_tests,
    positive_rate AS positive_test_rate
FROM us_state_tracking
WHERE year(date) >= 2020
