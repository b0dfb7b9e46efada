-- Delivered files with no batch under the exact process name, flagging case-blind matches.
WITH files AS (
  SELECT cutoff_date, entity_type, entity_code, submission_id, count(*) AS rows
  FROM report_rows GROUP BY cutoff_date, entity_type, entity_code, submission_id
)
SELECT f.cutoff_date, f.entity_type, f.entity_code, f.submission_id, f.rows,
       EXISTS (SELECT 1 FROM batch_registry r
               WHERE r.process_no = 8 AND upper(r.process) = 'VINTAGE_LOAD'
                 AND r.cutoff_date = f.cutoff_date AND r.entity_type = f.entity_type
                 AND r.entity_code = f.entity_code AND r.submission_id = f.submission_id) AS miscased
FROM files f
WHERE NOT EXISTS (SELECT 1 FROM batch_registry r
                  WHERE r.process_no = 8 AND r.process = 'VINTAGE_LOAD'
                    AND r.cutoff_date = f.cutoff_date AND r.entity_type = f.entity_type
                    AND r.entity_code = f.entity_code AND r.submission_id = f.submission_id)
