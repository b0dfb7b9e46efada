-- Check 101 stored by a run validated on 2025-01-14 and a clean rerun validated on 2025-01-15.
SELECT * FROM stored
UNION ALL
SELECT * REPLACE (DATE '2025-01-14' AS validation_date) FROM stored
