-- Every CSV file as its header and its records, each a list of unquoted fields.
WITH lines AS (
    SELECT file_id, [
        [
            if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ]
        FOR line IN regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n')
        IF line <> ''
    ] AS lines
    FROM global_files
)
SELECT file_id, lines[1] AS header, lines[2:] AS records FROM lines WHERE len(lines) > 0
