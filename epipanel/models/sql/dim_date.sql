SELECT d::DATE AS date_day, year(d)::INT AS year, month(d)::INT AS month, day(d)::INT AS day,
    quarter(d)::INT AS quarter, strftime(d, '%Y-%m') AS year_month, dayname(d) AS day_name,
    isodow(d) >= 6 AS is_weekend
FROM generate_series(DATE '2020-01-01', DATE '2026-12-30', INTERVAL 1 DAY) days(d)
