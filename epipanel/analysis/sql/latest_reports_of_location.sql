-- uses: latest_reports_per_location
SELECT * EXCLUDE (location) FROM latest_reports_per_location WHERE location = 'Orvandia'
