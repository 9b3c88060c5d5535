-- uses: reloaded_reports as global_epidemiology, load_state_feed, rebuild_country_summary
SELECT 'global_epidemiology' AS table_name, count(*) AS row_count,
    count(DISTINCT location) AS entities, min(date) AS first_date, max(date) AS last_date,
    (SELECT count(*) FROM global_feed WHERE continent <> '') - count(*) AS quarantined
FROM global_epidemiology
UNION ALL
SELECT 'us_state_tracking', count(*), count(DISTINCT state), min(date), max(date),
    (SELECT count(*) FROM state_records) - count(*)
FROM load_state_feed
UNION ALL
SELECT 'country_summary', count(*), count(DISTINCT location), min(first_reported_date),
    max(last_reported_date), 0
FROM rebuild_country_summary
