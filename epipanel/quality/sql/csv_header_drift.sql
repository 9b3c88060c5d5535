-- uses: split_files
WITH names AS (
    SELECT file_id, header, [
        if('country' IN header AND 'location' NOT IN header, 'country', 'location'), 'continent',
        'date', 'new_cases', 'new_deaths', 'total_cases', 'total_deaths', 'new_cases_per_million',
        'new_deaths_per_million', 'total_vaccinations', 'people_vaccinated_per_hundred',
        'population', 'gdp_per_capita', 'median_age'
    ] AS expected, unnest(list_distinct(header || expected)) AS column_name
    FROM split_files
)
SELECT file_id, column_name,
    CASE
        WHEN column_name NOT IN header THEN 'missing'
        WHEN column_name NOT IN expected THEN 'extra'
        WHEN column_name = 'country' THEN 'renamed'
    END AS finding
FROM names
WHERE finding IS NOT NULL AND column_name <> ''
