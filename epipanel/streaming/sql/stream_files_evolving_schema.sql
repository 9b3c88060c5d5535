-- uses: split_files
WITH headers AS (
    SELECT file_id, records, [lower(name) FOR name IN header] AS names FROM split_files
), columns AS (
    SELECT file_id, unnest([
        {'column_name': name,
            'filled': len([1 FOR r IN records IF r[list_position(names, name)] <> ''])}
        FOR name IN list_distinct(names) IF name <> ''
    ], recursive := true)
    FROM headers
)
SELECT column_name, count(*) AS files, min(file_id) AS first_file_id,
    sum(filled)::BIGINT AS filled_rows,
    (SELECT sum(len(records))::BIGINT FROM split_files) AS total_rows
FROM columns
GROUP BY column_name
