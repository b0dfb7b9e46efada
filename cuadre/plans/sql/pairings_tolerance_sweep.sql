-- Matches of check 101 at each tolerance.
WITH p AS (
  SELECT coalesce(cutoff_date = cutoff_date_tgt AND entity_type = entity_type_tgt AND entity_code = entity_code_tgt
                  AND office_code = office_code_tgt AND product_code = product_code_tgt AND vintage = vintage_tgt, false) AS k,
         greatest(abs(coalesce(principal, 0) - coalesce(principal_tgt, 0)), abs(coalesce(past_due, 0) - coalesce(past_due_tgt, 0)),
                  abs(coalesce(loans, 0) - coalesce(loans_tgt, 0))) AS worst
  FROM pairings
), t(tolerance) AS (VALUES (0.00), (0.01), (0.05), (0.10), (1.00), (100.00))
SELECT CAST(t.tolerance AS DECIMAL(29,2)) AS tolerance,
       (SELECT count(*) FROM p WHERE k AND worst <= t.tolerance) AS matches,
       (SELECT count(*) FROM p) AS rows
FROM t
