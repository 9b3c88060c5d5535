-- Means pass through a decimal, which removes the noise of summation before they are rounded.
-- uses: fct_country_vulnerability_index
SELECT vulnerability_tier, count(*) AS num_countries,
    round(avg(case_fatality_rate_pct)::DECIMAL(28, 10), 4)::DOUBLE AS avg_cfr_pct,
    min(case_fatality_rate_pct) AS min_cfr_pct, max(case_fatality_rate_pct) AS max_cfr_pct,
    round(avg(ifnull(peak_vaccinated_pct, 0))::DECIMAL(28, 10), 1)::DOUBLE AS avg_vaccination_pct,
    round(avg(gdp_per_capita)::DECIMAL(28, 10))::DOUBLE AS avg_gdp_per_capita,
    round(avg(median_age)::DECIMAL(28, 10), 1)::DOUBLE AS avg_median_age,
    round(avg(vulnerability_score)::DECIMAL(28, 10), 1)::DOUBLE AS avg_vulnerability_score,
    min(vulnerability_score) AS min_vulnerability_score,
    max(vulnerability_score) AS max_vulnerability_score
FROM fct_country_vulnerability_index
WHERE case_fatality_rate_pct IS NOT NULL
GROUP BY vulnerability_tier
