-- uses: rebuild_country_summary
SELECT row_number() OVER (
        ORDER BY peak_total_deaths DESC NULLS LAST, location, continent NULLS FIRST
    )::INT AS place,
    location, continent, peak_total_deaths, case_fatality_rate_pct
FROM rebuild_country_summary
QUALIFY place <= 5
