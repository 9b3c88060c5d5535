-- uses: stg_country_summary, dim_country
WITH compared AS (
    SELECT s.country_name, s.continent, d.country_name IS NOT NULL AS is_known, [
        name FOR name IN [
            'continent', 'days_with_data', 'first_reported_date', 'gdp_per_capita',
            'last_reported_date', 'median_age', 'peak_total_cases', 'peak_total_deaths',
            'population'
        ]
        IF (to_json(s) ->> name) IS DISTINCT FROM (to_json(d) ->> name)
    ] AS differing
    FROM stg_country_summary s LEFT JOIN dim_country d ON s.country_name = d.country_name
)
SELECT country_name, continent,
    if(is_known, if(len(differing) = 0, 'match', 'differs'), 'not_in_dimension') AS status,
    if(is_known, ifnull(array_to_string(differing, ','), ''), NULL) AS differing_columns
FROM compared
