SELECT 'global' AS source, * RENAME (location AS entity) FROM global_epidemiology
UNION ALL BY NAME
SELECT 'state' AS source, upper(state) AS entity, * EXCLUDE (state) FROM us_state_tracking
