WITH events AS (
    SELECT * EXCLUDE (created_at), NULL::BIGINT AS last_change_id, '' AS op FROM global_epidemiology
    UNION ALL
    SELECT row_id, new_row.*, change_id, op FROM global_changes
)
SELECT * EXCLUDE (op)
FROM (SELECT DISTINCT ON (id) * FROM events ORDER BY last_change_id DESC NULLS LAST)
WHERE op <> 'D'
