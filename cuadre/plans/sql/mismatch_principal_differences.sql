-- Principal differences of mismatched pairings of checks 101, 102 and 104 per check, date and entity.
WITH m AS (
  SELECT CAST(101 AS BIGINT) AS check_id, cutoff_date, entity_type, entity_code, principal, principal_tgt FROM pairings WHERE status = 'mismatch'
  UNION ALL
  SELECT CAST(102 AS BIGINT), cutoff_date, entity_type, entity_code, principal, principal_tgt FROM arrears_pairings WHERE status = 'mismatch'
  UNION ALL
  SELECT CAST(104 AS BIGINT), cutoff_date, entity_type, entity_code, principal, principal_tgt FROM risk_pairings WHERE status = 'mismatch'
)
SELECT check_id, cutoff_date, entity_type, entity_code, count(*) AS rows,
       CAST(sum(abs(coalesce(principal, 0) - coalesce(principal_tgt, 0))) AS DECIMAL(38,2)) AS abs_diff,
       CAST(sum(coalesce(principal, 0) - coalesce(principal_tgt, 0)) AS DECIMAL(38,2)) AS net_diff
FROM m GROUP BY check_id, cutoff_date, entity_type, entity_code
