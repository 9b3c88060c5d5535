-- uses: feed_fields
WITH lines AS (
    SELECT line_id,
        map(list(column_name), list({'text': value, 'number': number, 'whole': whole})) AS f
    FROM feed_fields
    GROUP BY line_id
    HAVING count(broken_constraint) = 0
)
SELECT line_id, f['country'].text AS location, f['continent'].text AS continent,
    try_cast(f['date'].text AS DATE) AS date,
    if(f['new_cases'].whole < 0, 0, f['new_cases'].whole) AS new_cases,
    if(f['new_deaths'].whole < 0, 0, f['new_deaths'].whole) AS new_deaths,
    f['total_cases'].whole AS total_cases, f['total_deaths'].whole AS total_deaths,
    f['new_cases_per_million'].number AS new_cases_per_million,
    f['new_deaths_per_million'].number AS new_deaths_per_million,
    f['total_vaccinations'].whole AS total_vaccinations,
    f['people_vaccinated_per_hundred'].number AS people_vaccinated_per_hundred,
    f['population'].whole AS population, f['gdp_per_capita'].number AS gdp_per_capita,
    f['median_age'].number AS median_age
FROM lines
