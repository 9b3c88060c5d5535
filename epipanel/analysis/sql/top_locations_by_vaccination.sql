-- uses: rebuild_country_summary
SELECT row_number() OVER (
        ORDER BY max_vaccination_pct DESC, location, continent NULLS FIRST
    )::INT AS place,
    location, continent, max_vaccination_pct, case_fatality_rate_pct
FROM rebuild_country_summary
WHERE max_vaccination_pct IS NOT NULL
QUALIFY place <= 10
