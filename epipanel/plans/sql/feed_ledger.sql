-- The ledger of the feeds, without its surrogate key.
-- uses: load_global_feed, load_state_feed
WITH items AS (
    SELECT 'global_feed' AS feed, fetched_at, 'line' AS unit,
        ifnull(continent, '') = '' AS is_dropped,
        CASE
            WHEN is_dropped OR line_id IN (SELECT line_id FROM load_global_feed) THEN NULL
            WHEN ifnull(length(country), 0) NOT BETWEEN 1 AND 100 THEN 'bad_entity'
            WHEN length(continent) > 50 THEN 'bad_continent'
            ELSE 'bad_date'
        END AS reason
    FROM global_feed
    UNION ALL
    SELECT 'state_feed', fetched_at, 'record', false,
        CASE
            WHEN state IS NOT NULL THEN NULL
            WHEN json_type(record, 'state') = 'VARCHAR'
                AND length(record ->> 'state') BETWEEN 1 AND 5 THEN 'bad_date'
            ELSE 'bad_entity'
        END
    FROM state_records
    JOIN state_feed USING (response_id)
    LEFT JOIN load_state_feed USING (response_id, position)
    UNION ALL
    SELECT 'state_feed', fetched_at, 'body', false, 'unreadable'
    FROM state_feed
    WHERE response_id NOT IN (SELECT response_id FROM state_records)
        AND NOT regexp_full_match(ifnull(body, ''), '\s*\[\s*\]\s*')
)
SELECT feed, fetched_at::DATE AS fetch_date, unit,
    CASE WHEN is_dropped THEN 'dropped' WHEN reason IS NULL THEN 'loaded' ELSE 'quarantined' END
        AS outcome,
    reason, count(*) AS items
FROM items
GROUP BY feed, fetch_date, unit, outcome, reason
