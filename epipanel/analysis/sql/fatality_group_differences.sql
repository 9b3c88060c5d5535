-- uses: dim_country
WITH ranked AS (
    SELECT continent, income_bucket, (rank() OVER by_rate + count(*) OVER by_rate) / 2 AS place
    FROM dim_country
    WHERE case_fatality_rate_pct IS NOT NULL
    WINDOW by_rate AS (ORDER BY case_fatality_rate_pct)
), everyone AS (
    SELECT count(*) AS total, avg(place) AS middle, var_pop(place) AS variance FROM ranked
), groups AS (
    SELECT grouped_by, label, count(*) AS countries, avg(place) AS mean_rank
    FROM ranked UNPIVOT (label FOR grouped_by IN (continent, income_bucket))
    GROUP BY grouped_by, label
), scored AS (
    SELECT groups.*,
        CASE WHEN variance > 0 AND countries < total THEN
            (mean_rank - middle) / sqrt(variance / countries * (total - countries) / (total - 1))
        END AS z_score
    FROM groups, everyone
)
SELECT *,
    ifnull(
        count(z_score) OVER () * sqrt(2 / pi()) * exp(-z_score * z_score / 2) < 0.05 * abs(z_score),
        false
    ) AS is_significant
FROM scored
