-- uses: load_global_feed
SELECT *, count(*) OVER same_day AS versions
FROM load_global_feed
WINDOW same_day AS (PARTITION BY location, date)
QUALIFY line_id = max(line_id) OVER same_day
