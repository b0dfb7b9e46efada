-- Per pairing, whether each measure agrees within 0.10, NULL counted as 0.
SELECT * EXCLUDE (status),
       abs(coalesce(principal, 0) - coalesce(principal_tgt, 0)) <= 0.10 AS principal_ok,
       abs(coalesce(past_due, 0) - coalesce(past_due_tgt, 0)) <= 0.10 AS past_due_ok,
       abs(coalesce(loans, 0) - coalesce(loans_tgt, 0)) <= 0.10 AS loans_ok
FROM pairings
