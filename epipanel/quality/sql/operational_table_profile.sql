-- uses: rebuild_country_summary
SELECT 'global_epidemiology' AS table_name, count(*) AS row_count,
    count(DISTINCT location) AS entities, min(date) AS first_date, max(date) AS last_date
FROM global_epidemiology
UNION ALL
SELECT 'us_state_tracking', count(*), count(DISTINCT state), min(date), max(date)
FROM us_state_tracking
UNION ALL
SELECT 'country_summary', count(*), count(DISTINCT location), min(first_reported_date),
    max(last_reported_date)
FROM rebuild_country_summary
