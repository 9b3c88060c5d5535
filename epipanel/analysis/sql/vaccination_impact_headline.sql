-- uses: fct_vaccination_impact
SELECT continent, count(*) AS countries, avg(pre) AS avg_pre, avg(post) AS avg_post,
    median(post - pre) AS median_change, count(*) FILTER (post < pre) AS countries_improved
FROM (
    SELECT continent, pre_daily_deaths_per_million AS pre, post_daily_deaths_per_million AS post
    FROM fct_vaccination_impact
)
WHERE pre + post IS NOT NULL
GROUP BY ROLLUP (continent)
HAVING countries > 0
