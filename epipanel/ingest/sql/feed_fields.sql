-- One row per field of the lines that have a continent, with what can be read from it.
WITH fields AS (
    FROM (SELECT * FROM global_feed WHERE continent <> '')
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        country, continent, date, new_cases, new_deaths, total_cases, total_deaths,
        new_cases_per_million, new_deaths_per_million, total_vaccinations,
        people_vaccinated_per_hundred, population, gdp_per_capita, median_age
    ))
)
SELECT line_id, column_name, value,
    CASE WHEN regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN trim(value, ' ')
    END AS numeral,
    if(isfinite(try_cast(numeral AS DOUBLE)), try_cast(numeral AS DOUBLE), NULL) AS number,
    if(number = trunc(number), try_cast(try_cast(numeral AS DECIMAL(38, 0)) AS BIGINT), NULL)
        AS whole,
    CASE
        WHEN column_name IN ('country', 'date') AND ifnull(value, '') = '' THEN 'missing'
        WHEN length(value) > MAP {'country': 100, 'continent': 50}[column_name] THEN 'too_long'
        WHEN column_name = 'date'
            AND (length(value) <> 10 OR try_cast(value AS DATE)::VARCHAR IS DISTINCT FROM value)
            THEN 'bad_date'
    END AS broken_constraint
FROM fields
