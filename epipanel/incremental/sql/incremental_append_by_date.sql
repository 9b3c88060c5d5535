-- uses: load_global_feed
SELECT * FROM load_global_feed
WHERE date > (SELECT ifnull(max(date), DATE '-infinity') FROM global_epidemiology)
