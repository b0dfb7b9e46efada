-- Rows under each (validation date, cut-off date, check id) of check 101's stored result.
SELECT validation_date, cutoff_date, check_id, count(*) AS rows FROM stored GROUP BY validation_date, cutoff_date, check_id
