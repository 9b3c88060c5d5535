-- uses: load_global_feed
WITH both_sides AS (
    SELECT false AS is_new, * EXCLUDE (created_at) FROM global_epidemiology
    UNION ALL
    SELECT true, * FROM load_global_feed
)
SELECT * EXCLUDE (is_new, id),
    if(bool_and(is_new) OVER same_day, 'inserted', if(is_new, 'updated', 'kept')) AS action
FROM both_sides
WINDOW same_day AS (PARTITION BY location, date)
QUALIFY row_number() OVER (same_day ORDER BY is_new DESC, id DESC) = 1
