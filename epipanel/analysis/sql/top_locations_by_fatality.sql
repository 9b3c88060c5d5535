-- uses: rebuild_country_summary
SELECT row_number() OVER (
        ORDER BY case_fatality_rate_pct DESC NULLS FIRST, location, continent NULLS FIRST
    )::INT AS place,
    location, continent, peak_total_cases, peak_total_deaths, case_fatality_rate_pct
FROM rebuild_country_summary
WHERE peak_total_cases > 100000
QUALIFY place <= 10
