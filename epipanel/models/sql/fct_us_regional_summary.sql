-- The lists are the four census regions of the United States.
-- uses: fct_us_state_severity
SELECT
    CASE
        WHEN state_code IN split('CT MA ME NH NJ NY PA RI VT', ' ') THEN 'Northeast'
        WHEN state_code IN split('AL AR DC DE FL GA KY LA MD MS NC OK SC TN TX VA WV', ' ')
            THEN 'South'
        WHEN state_code IN split('IA IL IN KS MI MN MO ND NE OH SD WI', ' ') THEN 'Midwest'
        WHEN state_code IN split('AK AZ CA CO HI ID MT NM NV OR UT WA WY', ' ') THEN 'West'
        ELSE 'Other Territories'
    END AS region,
    count(*) AS num_states,
    sum(peak_currently_hospitalized)::BIGINT AS total_peak_hospitalized,
    sum(peak_currently_in_icu)::BIGINT AS total_peak_icu,
    sum(peak_currently_on_ventilator)::BIGINT AS total_peak_ventilator,
    sum(peak_cumulative_deaths)::BIGINT AS total_deaths,
    sum(peak_cumulative_positive)::BIGINT AS total_positive_cases,
    round(avg(peak_positive_test_rate)::DECIMAL(28, 10), 4)::DOUBLE AS avg_peak_positive_rate,
    round(avg(peak_currently_hospitalized)) AS avg_peak_hospitalized_per_state,
    round(avg(peak_currently_in_icu)) AS avg_peak_icu_per_state
FROM fct_us_state_severity
GROUP BY region
