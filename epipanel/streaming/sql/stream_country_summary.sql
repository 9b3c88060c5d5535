-- uses: rebuild_country_summary
SELECT * FROM rebuild_country_summary
