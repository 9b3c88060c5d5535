-- uses: load_global_feed
SELECT * RENAME (line_id AS id) FROM load_global_feed
