-- Correct marts pass all their tests, so only a staging or intermediate model can block others.
-- uses: build_all_models, staging_data_tests, mart_data_tests
WITH failures AS (
    SELECT model, count(*) AS failed
    FROM (FROM staging_data_tests UNION ALL FROM mart_data_tests)
    WHERE NOT passed
    GROUP BY model
), judged AS (
    SELECT model, row_count, ifnull(failed, 0) AS failed,
        layer <> 'staging' AND model <> 'dim_date'
        AND if(contains(model, '_us_'), 'stg_us_state_tracking', 'stg_global_epidemiology')
            IN (SELECT model FROM failures) AS is_skipped
    FROM build_all_models LEFT JOIN failures USING (model)
)
SELECT model, if(is_skipped, 'skipped', if(failed > 0, 'failed', 'passed')) AS status,
    if(is_skipped, NULL, failed) AS failed_tests, if(is_skipped, NULL, row_count) AS row_count
FROM judged
