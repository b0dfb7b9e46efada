-- Rows stored under each (validation date, cut-off date, check id) for checks 101 to 104 validated on 2025-01-15.
WITH r AS (
  SELECT CAST(101 AS BIGINT) AS check_id, coalesce(cutoff_date, cutoff_date_tgt) AS cutoff_date FROM pairings
  UNION ALL SELECT 102, coalesce(cutoff_date, cutoff_date_tgt) FROM arrears_pairings
  UNION ALL SELECT 103, coalesce(cutoff_date, cutoff_date_tgt) FROM check_103_pairings
  UNION ALL SELECT 104, coalesce(cutoff_date, cutoff_date_tgt) FROM risk_pairings
)
SELECT DATE '2025-01-15' AS validation_date, cutoff_date, check_id, count(*) AS rows FROM r GROUP BY cutoff_date, check_id
