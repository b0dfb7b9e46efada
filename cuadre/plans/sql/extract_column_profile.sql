-- Nulls, empty, padded and distinct values of each legacy extract column per check.
WITH cells AS (
  SELECT check_id, 'tie_fecha' AS "column", tie_fecha AS value FROM legacy_balances UNION ALL
  SELECT check_id, 'entity_type', entity_type FROM legacy_balances UNION ALL
  SELECT check_id, 'entity_code', entity_code FROM legacy_balances UNION ALL
  SELECT check_id, 'office_code', office_code FROM legacy_balances UNION ALL
  SELECT check_id, 'product_code', product_code FROM legacy_balances UNION ALL
  SELECT check_id, 'vintage', vintage FROM legacy_balances UNION ALL
  SELECT check_id, 'principal', principal FROM legacy_balances UNION ALL
  SELECT check_id, 'past_due', past_due FROM legacy_balances UNION ALL
  SELECT check_id, 'loans', loans FROM legacy_balances
)
SELECT check_id, "column", count(*) AS rows,
       count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE trim(value) = '') AS empties,
       count(*) FILTER (WHERE trim(value) <> '' AND value <> trim(value)) AS padded,
       count(DISTINCT value) AS distinct_values
FROM cells GROUP BY check_id, "column"
