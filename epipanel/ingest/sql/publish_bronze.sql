-- uses: rebuild_country_summary
WITH cells AS (
    SELECT 'global_epidemiology' AS table_name, *
    FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(* EXCLUDE (id, created_at))),
            count(DISTINCT COLUMNS(* EXCLUDE (id, created_at)))]
        FROM global_epidemiology
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'us_state_tracking', *
    FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(* EXCLUDE (id, created_at))),
            count(DISTINCT COLUMNS(* EXCLUDE (id, created_at)))]
        FROM us_state_tracking
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'country_summary', *
    FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
        FROM rebuild_country_summary
    ) ON COLUMNS(*))
)
SELECT table_name, name AS column_name, value[1] AS row_count, value[1] - value[2] AS null_count,
    value[3] AS distinct_count
FROM cells
