-- uses: state_days
WITH days AS (
    SELECT state_code, report_date, currently_hospitalized AS patients,
        patients >= max(patients) OVER (PARTITION BY state_code) / 2 AS in_surge
    FROM state_days
    WHERE patients IS NOT NULL
)
SELECT state_code, max(patients) AS peak_hospitalized,
    first(report_date ORDER BY patients DESC, report_date) AS peak_date,
    min(report_date) FILTER (in_surge) AS surge_start,
    max(report_date) FILTER (in_surge) AS surge_end,
    count(*) FILTER (in_surge) AS surge_days,
    (peak_date - (
        SELECT report_date FROM days
        GROUP BY report_date ORDER BY sum(patients) DESC, report_date LIMIT 1
    ))::INT AS days_after_national_peak
FROM days
GROUP BY state_code
