-- uses: entity_reports
WITH latest AS (
    SELECT * FROM entity_reports QUALIFY id = max(id) OVER (PARTITION BY source, entity, date)
), points AS (
    UNPIVOT latest
    ON total_cases, total_deaths, total_vaccinations, positive, death, total_test_results
    INTO NAME counter VALUE value
)
SELECT source, entity, counter, date, value, lag(date) OVER in_time AS previous_date,
    lag(value) OVER in_time AS previous_value, previous_value - value AS fall
FROM points
WINDOW in_time AS (PARTITION BY source, entity, counter ORDER BY date)
QUALIFY fall > 0
