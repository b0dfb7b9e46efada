-- Smallest submission id per slice and how many distinct ones it holds.
SELECT format_code, cutoff_date, entity_type, entity_code,
       min(submission_id) AS submission_id,
       count(DISTINCT submission_id) AS submissions
FROM report_rows
GROUP BY format_code, cutoff_date, entity_type, entity_code
