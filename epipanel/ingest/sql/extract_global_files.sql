-- uses: split_files
WITH records AS (
    SELECT file_id, header, unnest(records) AS record FROM split_files
), picked AS (
    SELECT file_id, header, [
        nullif(record[list_position(header, name)], '') FOR name IN [
            if('location' IN header, 'location', 'country'), 'continent', 'date', 'new_cases',
            'new_deaths', 'total_cases', 'total_deaths', 'new_cases_per_million',
            'new_deaths_per_million', 'total_vaccinations', 'people_vaccinated_per_hundred',
            'population', 'gdp_per_capita', 'median_age'
        ]
    ] AS f
    FROM records
)
SELECT file_id, f[1] AS location, f[2] AS continent, f[3] AS date, f[4] AS new_cases,
    f[5] AS new_deaths, f[6] AS total_cases, f[7] AS total_deaths, f[8] AS new_cases_per_million,
    f[9] AS new_deaths_per_million, f[10] AS total_vaccinations,
    f[11] AS people_vaccinated_per_hundred, f[12] AS population, f[13] AS gdp_per_capita,
    f[14] AS median_age
FROM picked
WHERE f[2] IS NOT NULL OR 'continent' NOT IN header
