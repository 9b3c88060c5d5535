-- uses: feed_fields
SELECT line_id, column_name,
    CASE
        WHEN column_name IN ('country', 'continent', 'date') THEN broken_constraint
        WHEN ifnull(trim(value, ' '), '') = '' THEN NULL
        WHEN number IS NULL THEN 'not_a_number'
        WHEN whole IS NULL
            AND regexp_full_match(column_name, 'new_(cases|deaths)|total_.*|population')
            THEN 'not_whole'
        WHEN whole < 0 AND column_name IN ('new_cases', 'new_deaths') THEN 'negative'
    END AS rule,
    value, broken_constraint IS NOT NULL AS blocks_load
FROM feed_fields
WHERE rule IS NOT NULL
