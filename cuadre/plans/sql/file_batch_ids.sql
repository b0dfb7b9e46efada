-- Batch id per delivered file: its smallest registered id, else the next ids after the registry's largest in key order.
WITH registered AS (
  SELECT cutoff_date, entity_type, entity_code, submission_id, min(batch_id) AS batch_id
  FROM batch_registry WHERE process_no = 8 AND process = 'VINTAGE_LOAD'
  GROUP BY cutoff_date, entity_type, entity_code, submission_id
), files AS (
  SELECT DISTINCT cutoff_date, entity_type, entity_code, submission_id FROM report_rows
)
SELECT f.cutoff_date, f.entity_type, f.entity_code, f.submission_id,
       CASE WHEN r.batch_id IS NOT NULL THEN r.batch_id
            ELSE (SELECT max(batch_id) FROM batch_registry)
                 + row_number() OVER (PARTITION BY r.batch_id IS NULL
                                      ORDER BY f.cutoff_date, f.entity_type, f.entity_code, f.submission_id) END AS batch_id,
       r.batch_id IS NULL AS is_new
FROM files f LEFT JOIN registered r USING (cutoff_date, entity_type, entity_code, submission_id)
