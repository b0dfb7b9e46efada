-- The stored form of check 101's run validated on 2025-01-15.
SELECT *, DATE '2025-01-15' AS validation_date, CAST(101 AS BIGINT) AS check_id
FROM (SELECT * REPLACE (CASE WHEN status = 'extra' THEN value_2_tgt ELSE value_2 END AS value_2) FROM rendered)
