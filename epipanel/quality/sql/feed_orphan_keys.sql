-- uses: load_global_feed, dim_country, dim_date
SELECT 'country' AS relationship, location AS value, count(*) AS lines,
    min(line_id) AS first_line_id
FROM load_global_feed ANTI JOIN dim_country ON location = country_name
GROUP BY location
UNION ALL
SELECT 'date', date::VARCHAR, count(*), min(line_id)
FROM load_global_feed ANTI JOIN dim_date ON date = date_day
GROUP BY date
