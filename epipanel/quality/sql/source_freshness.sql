-- uses: entity_reports
SELECT source, entity, max(date) AS last_date,
    (max(last_date) OVER (PARTITION BY source) - last_date)::INT AS days_behind,
    days_behind > 7 AS stale, max(created_at::DATE - date)::INT AS max_delay_days,
    count(*) FILTER (created_at::DATE - date > 7) AS late_rows
FROM entity_reports
GROUP BY source, entity
