-- Entities and dates delivered under more than one submission, first and last submission.
WITH per AS (
  SELECT cutoff_date, entity_type, entity_code, submission_id,
         min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS n
  FROM report_rows GROUP BY cutoff_date, entity_type, entity_code, submission_id
), ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY cutoff_date, entity_type, entity_code ORDER BY first_at, submission_id) AS rf,
         row_number() OVER (PARTITION BY cutoff_date, entity_type, entity_code ORDER BY last_at DESC, submission_id DESC) AS rl,
         count(*) OVER (PARTITION BY cutoff_date, entity_type, entity_code) AS submissions
  FROM per
)
SELECT a.cutoff_date, a.entity_type, a.entity_code, a.submissions,
       a.submission_id AS first_submission, b.submission_id AS last_submission,
       a.n AS first_rows, b.n AS last_rows, a.first_at AS first_received, b.last_at AS last_received
FROM ranked a JOIN ranked b USING (cutoff_date, entity_type, entity_code)
WHERE a.rf = 1 AND b.rl = 1 AND a.submissions > 1
