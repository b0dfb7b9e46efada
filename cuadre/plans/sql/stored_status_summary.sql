-- Outcome counts per check, cut-off date and status over checks 101 to 104, with their share of the date.
WITH r AS (
  SELECT CAST(101 AS BIGINT) AS check_id, coalesce(cutoff_date, cutoff_date_tgt) AS cutoff_date, status FROM pairings
  UNION ALL SELECT 102, coalesce(cutoff_date, cutoff_date_tgt), status FROM arrears_pairings
  UNION ALL SELECT 103, coalesce(cutoff_date, cutoff_date_tgt), status FROM check_103_pairings
  UNION ALL SELECT 104, coalesce(cutoff_date, cutoff_date_tgt), status FROM risk_pairings
), c AS (
  SELECT check_id, cutoff_date, status, count(*) AS rows FROM r GROUP BY check_id, cutoff_date, status
)
SELECT check_id, cutoff_date, status, rows, rows / sum(rows) OVER (PARTITION BY check_id, cutoff_date) AS share FROM c
