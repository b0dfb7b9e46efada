-- Distinct rows of each slice's most recently delivered submission.
WITH arr AS (
  SELECT format_code, cutoff_date, entity_type, entity_code, submission_id, max(received_at) AS arrival
  FROM report_rows GROUP BY format_code, cutoff_date, entity_type, entity_code, submission_id
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY format_code, cutoff_date, entity_type, entity_code
                                 ORDER BY arrival DESC, submission_id DESC) AS rn FROM arr) WHERE rn = 1
)
SELECT DISTINCT r.* FROM report_rows r
JOIN latest l USING (format_code, cutoff_date, entity_type, entity_code, submission_id)
