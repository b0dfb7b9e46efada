-- Legacy extract rows that cannot be reconciled cleanly, one row per problem, identical rows counted.
WITH g AS (
  SELECT check_id, tie_fecha, entity_type, entity_code, office_code, product_code, vintage, principal, past_due, loans,
         count(*) AS copies
  FROM legacy_balances
  GROUP BY check_id, tie_fecha, entity_type, entity_code, office_code, product_code, vintage, principal, past_due, loans
), p AS (
  SELECT *, 'bad_date' AS problem, copies AS row_count FROM g
  WHERE NOT coalesce(regexp_matches(tie_fecha, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$')
                     AND try_strptime(substring(tie_fecha, 1, 10), '%Y-%m-%d') IS NOT NULL, false)
  UNION ALL
  SELECT *, 'null_key', copies FROM g
  WHERE entity_type IS NULL OR trim(entity_type) = '' OR entity_code IS NULL OR trim(entity_code) = ''
     OR office_code IS NULL OR trim(office_code) = '' OR product_code IS NULL OR trim(product_code) = ''
     OR vintage IS NULL OR trim(vintage) = ''
  UNION ALL
  SELECT *, 'bad_number', copies FROM g
  WHERE (principal IS NOT NULL AND trim(principal) <> '' AND NOT regexp_matches(trim(principal), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'))
     OR (past_due IS NOT NULL AND trim(past_due) <> '' AND NOT regexp_matches(trim(past_due), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'))
     OR (loans IS NOT NULL AND trim(loans) <> '' AND NOT regexp_matches(trim(loans), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'))
  UNION ALL
  SELECT *, 'padded_text', copies FROM g WHERE product_code <> trim(product_code)
  UNION ALL
  SELECT *, 'repeated', copies - 1 FROM g WHERE copies > 1
)
SELECT check_id, tie_fecha, entity_type, entity_code, office_code, product_code, vintage, principal, past_due, loans,
       problem, row_count
FROM p
