-- Facts of format 311 on 2024-06-30 of the entity with the most report rows, loaded alone: their file keeps
-- its registered batch id, or is the only new file.
WITH hot AS (
  SELECT entity_type, entity_code FROM report_rows GROUP BY entity_type, entity_code
  ORDER BY count(*) DESC, entity_type, entity_code LIMIT 1
), own_file AS (
  SELECT cutoff_date, entity_type, entity_code, min(submission_id) AS submission_id
  FROM report_rows JOIN hot USING (entity_type, entity_code)
  WHERE format_code = 311 AND cutoff_date = DATE '2024-06-30'
  GROUP BY cutoff_date, entity_type, entity_code
), own_batch AS (
  SELECT coalesce(
    (SELECT min(batch_id) FROM batch_registry JOIN own_file USING (cutoff_date, entity_type, entity_code, submission_id)
     WHERE process_no = 8 AND process = 'VINTAGE_LOAD'),
    (SELECT max(batch_id) + 1 FROM batch_registry)) AS batch_id
)
SELECT f.* REPLACE ((SELECT batch_id FROM own_batch) AS batch_id)
FROM facts f JOIN hot USING (entity_type, entity_code)
WHERE f.format_code = 311 AND f.cutoff_date = DATE '2024-06-30'
