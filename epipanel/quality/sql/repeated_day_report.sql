-- uses: entity_reports
SELECT source, entity, date, count(*) AS row_count,
    count(DISTINCT row(*COLUMNS(* EXCLUDE (id, created_at)))) AS versions,
    min(id) AS first_id, max(id) AS last_id
FROM entity_reports
GROUP BY source, entity, date
HAVING row_count > 1
