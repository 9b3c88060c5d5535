-- uses: rebuild_country_summary
SELECT * RENAME (location AS country_name) FROM rebuild_country_summary
