-- uses: rebuild_country_summary
SELECT continent,
    round(sum((case_fatality_rate_pct * 1e5)::HUGEINT) // count(*), -1) / 1e5 AS avg_cfr,
    count(*) AS countries
FROM rebuild_country_summary
WHERE case_fatality_rate_pct IS NOT NULL
GROUP BY continent
