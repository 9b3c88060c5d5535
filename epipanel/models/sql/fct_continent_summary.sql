-- uses: pooled_outcomes
SELECT * EXCLUDE (income_bucket) RENAME (pooled_rate AS continent_cfr_pct)
FROM pooled_outcomes
WHERE income_bucket IS NULL
