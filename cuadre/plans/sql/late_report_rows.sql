-- Report rows received more than 45 days after their cut-off date, per slice.
SELECT format_code, cutoff_date, entity_type, entity_code,
       count(*) FILTER (WHERE received_at > CAST(cutoff_date + INTERVAL 45 DAY AS TIMESTAMP)) AS late_rows,
       count(*) AS total_rows,
       CAST(max(floor((epoch_us(received_at) - epoch_us(CAST(cutoff_date AS TIMESTAMP))) / 86400000000.0)) AS INTEGER) AS max_delay_days
FROM report_rows
GROUP BY format_code, cutoff_date, entity_type, entity_code
HAVING count(*) FILTER (WHERE received_at > CAST(cutoff_date + INTERVAL 45 DAY AS TIMESTAMP)) > 0
