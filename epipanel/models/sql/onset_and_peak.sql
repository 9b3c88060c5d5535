-- uses: trailing_sums, dim_country
WITH courses AS (
    SELECT country_name, min(report_date) FILTER (case_sum > 5 * size) AS onset,
        first(report_date ORDER BY mean_420ths DESC, report_date) AS peak_date,
        max(mean_420ths) AS peak
    FROM trailing_sums
    GROUP BY country_name
)
SELECT *, round(peak * 1000000000 // nullif(420 * population::HUGEINT, 0), -1) / 1e3
    AS peak_cases_per_million
FROM dim_country JOIN courses USING (country_name)
