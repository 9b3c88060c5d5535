-- uses: stg_us_state_tracking
SELECT * FROM stg_us_state_tracking
QUALIFY id = max(id) OVER (PARTITION BY state_code, report_date)
