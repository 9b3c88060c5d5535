-- uses: load_state_feed
SELECT * FROM load_state_feed
WHERE date > (SELECT ifnull(max(date), DATE '-infinity') FROM us_state_tracking)
