-- Check 101 stored by two runs validated on consecutive days.
SELECT * FROM stored
UNION ALL
SELECT * REPLACE (DATE '2025-01-16' AS validation_date) FROM stored
