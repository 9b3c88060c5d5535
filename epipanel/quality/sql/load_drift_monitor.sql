WITH loads AS (
    SELECT created_at::DATE AS load_date, count(*) AS row_count,
        count(*) - count(new_cases) AS nulls,
        count(*) FILTER (
            new_cases_per_million < 0
            OR people_vaccinated_per_hundred < 0 OR people_vaccinated_per_hundred > 100
        ) AS out_of_range_rows,
        sum(row_count) OVER week_before AS past_rows, sum(nulls) OVER week_before AS past_nulls
    FROM global_epidemiology
    GROUP BY load_date
    WINDOW week_before AS (ORDER BY load_date RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT load_date, row_count, nulls / row_count AS null_rate, out_of_range_rows,
    past_rows / 7 AS baseline_rows, past_nulls / past_rows AS baseline_null_rate,
    ifnull(14 * row_count NOT BETWEEN past_rows AND 4 * past_rows, false) AS volume_alert,
    ifnull(20 * nulls * past_rows > (20 * past_nulls + past_rows) * row_count, false) AS null_alert
FROM loads
