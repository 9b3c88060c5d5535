SELECT * FROM main.global_changes WHERE changed_at <= TIMESTAMP '2023-02-15'
