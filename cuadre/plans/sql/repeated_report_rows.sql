-- Delivered rows occurring more than once (equal submission id and row number are equal rows).
SELECT submission_id, seq, format_code, cutoff_date, entity_type, entity_code, count(*) AS copies
FROM report_rows
GROUP BY submission_id, seq, format_code, cutoff_date, entity_type, entity_code
HAVING count(*) > 1
