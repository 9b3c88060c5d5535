-- uses: country_days
SELECT country_name, count(*) AS days,
    if(days >= 3 AND min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation,
    if(days >= 3 AND min(x) < max(x), regr_slope(y, x), NULL) AS slope
FROM (SELECT country_name, vaccinated_pct AS x, new_deaths_per_million AS y FROM country_days)
WHERE x + y IS NOT NULL
GROUP BY country_name
