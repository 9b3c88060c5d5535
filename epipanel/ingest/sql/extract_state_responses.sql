-- uses: state_records
SELECT entry.key AS field, count(*) AS records_with_field,
    count(*) FILTER (entry.type <> 'NULL') AS records_with_value,
    (SELECT count(*) FROM state_records) AS total_records
FROM state_records, json_each(record) entry
GROUP BY entry.key
