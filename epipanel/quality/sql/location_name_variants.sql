WITH spellings AS (
    SELECT location, count(*) AS reports, min(date) AS first_date, max(date) AS last_date,
        upper(replace(lower(trim(regexp_replace(location, ' +', ' ', 'g'), ' ')), 'ß', 'ss'))
            AS plain
    FROM global_epidemiology
    GROUP BY location
), usual AS (
    SELECT plain, first(location ORDER BY reports DESC, location) AS usual_spelling
    FROM spellings
    GROUP BY plain
)
SELECT * EXCLUDE (plain)
FROM spellings JOIN usual USING (plain)
WHERE location <> usual_spelling
