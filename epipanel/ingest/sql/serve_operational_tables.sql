WITH reports AS (
    SELECT 'global_epidemiology' AS table_name, location AS entity, date FROM global_epidemiology
    UNION ALL
    SELECT 'us_state_tracking', state, date FROM us_state_tracking
)
SELECT table_name, strftime(date, '%Y-%m') AS year_month, count(*) AS row_count,
    count(DISTINCT entity) AS entities, count(DISTINCT (entity, date)) AS entity_days,
    min(date) AS first_date, max(date) AS last_date,
    min(entity) AS first_entity, max(entity) AS last_entity
FROM reports
GROUP BY table_name, year_month
