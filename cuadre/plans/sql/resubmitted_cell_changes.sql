-- Cells that differ between each submission of an entity's file and the one before it.
WITH submissions AS (
  SELECT cutoff_date, entity_type, entity_code, submission_id,
         lag(submission_id) OVER (PARTITION BY cutoff_date, entity_type, entity_code ORDER BY min(received_at), submission_id) AS previous_id
  FROM report_rows GROUP BY cutoff_date, entity_type, entity_code, submission_id
), pairs AS (
  SELECT * FROM submissions WHERE previous_id IS NOT NULL
), cells AS (
  SELECT DISTINCT cutoff_date, entity_type, entity_code, submission_id, format_code, unit_code, line_code, seq, column_no, value FROM resolved_src
), later AS (
  SELECT c.*, p.previous_id FROM cells c JOIN pairs p USING (cutoff_date, entity_type, entity_code, submission_id)
), earlier AS (
  SELECT c.* REPLACE (p.submission_id AS submission_id), p.previous_id
  FROM cells c JOIN pairs p ON p.cutoff_date = c.cutoff_date AND p.entity_type = c.entity_type AND p.entity_code = c.entity_code AND p.previous_id = c.submission_id
)
SELECT cutoff_date, entity_type, entity_code, submission_id, previous_id, format_code, unit_code, line_code, seq, column_no,
       CASE WHEN e.value IS NULL THEN 'added' WHEN l.value IS NULL THEN 'removed' ELSE 'changed' END AS change,
       e.value AS old_value, l.value AS new_value
FROM later l FULL JOIN earlier e
  USING (cutoff_date, entity_type, entity_code, submission_id, previous_id, format_code, unit_code, line_code, seq, column_no)
WHERE l.value IS DISTINCT FROM e.value
