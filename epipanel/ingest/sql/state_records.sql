-- The elements of the bodies that are arrays of objects.
WITH arrays AS (
    SELECT response_id, json_extract(if(json_valid(body), body, NULL), '$[*]') AS records
    FROM state_feed
)
SELECT response_id, (generate_subscripts(records, 1) - 1)::INT AS position,
    unnest(records) AS record
FROM arrays
WHERE list_bool_and([json_type(record) IS NOT DISTINCT FROM 'OBJECT' FOR record IN records])
