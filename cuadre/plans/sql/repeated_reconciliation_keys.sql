-- Reconciliation keys (date and keys as text) repeated on either side of checks 101 to 104.
WITH k AS (
  SELECT CAST(101 AS BIGINT) AS check_id, 'source' AS side, concat_ws('|', coalesce(strftime(coalesce(try_cast(tie_fecha AS DATE), CAST(try_cast(tie_fecha AS TIMESTAMP) AS DATE)), '%Y-%m-%d'), ''), coalesce(CAST(try_cast(trim(entity_type) AS INTEGER) AS VARCHAR), ''), coalesce(CAST(try_cast(trim(entity_code) AS INTEGER) AS VARCHAR), ''), coalesce(CAST(try_cast(trim(office_code) AS INTEGER) AS VARCHAR), ''), coalesce(product_code, ''), coalesce(CAST(try_cast(trim(vintage) AS INTEGER) AS VARCHAR), '')) AS key FROM legacy_balances WHERE check_id = 101
  UNION ALL
  SELECT CAST(101 AS BIGINT), 'target', concat_ws('|', coalesce(strftime(fecha_corte, '%Y-%m-%d'), ''), coalesce(CAST(entity_type AS VARCHAR), ''), coalesce(CAST(entity_code AS VARCHAR), ''), coalesce(CAST(office_code AS VARCHAR), ''), coalesce(product_code, ''), coalesce(CAST(vintage AS VARCHAR), '')) FROM migrated_balances WHERE report = 'PORTFOLIO' AND format_code IN (311, 322) AND fecha_corte <= DATE '2024-12-31'
  UNION ALL
  SELECT CAST(102 AS BIGINT) AS check_id, 'source' AS side, concat_ws('|', coalesce(strftime(coalesce(try_cast(tie_fecha AS DATE), CAST(try_cast(tie_fecha AS TIMESTAMP) AS DATE)), '%Y-%m-%d'), ''), coalesce(CAST(try_cast(trim(entity_type) AS INTEGER) AS VARCHAR), ''), coalesce(CAST(try_cast(trim(entity_code) AS INTEGER) AS VARCHAR), ''), coalesce(CAST(try_cast(trim(office_code) AS INTEGER) AS VARCHAR), ''), coalesce(product_code, ''), coalesce(CAST(try_cast(trim(vintage) AS INTEGER) AS VARCHAR), ''), coalesce(CAST(try_cast(trim(loans) AS BIGINT) AS VARCHAR), '')) AS key FROM legacy_balances WHERE check_id = 102
  UNION ALL
  SELECT CAST(102 AS BIGINT), 'target', concat_ws('|', coalesce(strftime(fecha_corte, '%Y-%m-%d'), ''), coalesce(CAST(entity_type AS VARCHAR), ''), coalesce(CAST(entity_code AS VARCHAR), ''), coalesce(CAST(office_code AS VARCHAR), ''), coalesce(product_code, ''), coalesce(CAST(vintage AS VARCHAR), ''), coalesce(CAST(loans AS VARCHAR), '')) FROM migrated_balances WHERE report = 'ARREARS' AND format_code IN (347) AND fecha_corte <= DATE '2024-12-31'
  UNION ALL
  SELECT CAST(103 AS BIGINT) AS check_id, 'source' AS side, concat_ws('|', coalesce(strftime(coalesce(try_cast(tie_fecha AS DATE), CAST(try_cast(tie_fecha AS TIMESTAMP) AS DATE)), '%Y-%m-%d'), ''), coalesce(CAST(try_cast(trim(entity_type) AS INTEGER) AS VARCHAR), ''), coalesce(CAST(try_cast(trim(entity_code) AS INTEGER) AS VARCHAR), ''), coalesce(CAST(try_cast(trim(office_code) AS INTEGER) AS VARCHAR), ''), coalesce(product_code, ''), coalesce(CAST(try_cast(trim(vintage) AS INTEGER) AS VARCHAR), ''), coalesce(CAST(try_cast(trim(past_due) AS DECIMAL(29,2)) AS VARCHAR), ''), coalesce(CAST(try_cast(trim(loans) AS BIGINT) AS VARCHAR), '')) AS key FROM legacy_balances WHERE check_id = 103
  UNION ALL
  SELECT CAST(103 AS BIGINT), 'target', concat_ws('|', coalesce(strftime(fecha_corte, '%Y-%m-%d'), ''), coalesce(CAST(entity_type AS VARCHAR), ''), coalesce(CAST(entity_code AS VARCHAR), ''), coalesce(CAST(office_code AS VARCHAR), ''), coalesce(product_code, ''), coalesce(CAST(vintage AS VARCHAR), ''), coalesce(CAST(CAST(CAST(past_due AS VARCHAR) AS DECIMAL(29,2)) AS VARCHAR), ''), coalesce(CAST(loans AS VARCHAR), '')) FROM migrated_balances WHERE report = 'PORTFOLIO' AND format_code IN (412, 455) AND fecha_corte <= DATE '2024-12-31'
  UNION ALL
  SELECT CAST(104 AS BIGINT) AS check_id, 'source' AS side, concat_ws('|', coalesce(strftime(coalesce(try_cast(tie_fecha AS DATE), CAST(try_cast(tie_fecha AS TIMESTAMP) AS DATE)), '%Y-%m-%d'), ''), coalesce(CAST(try_cast(trim(entity_type) AS INTEGER) AS VARCHAR), ''), coalesce(CAST(try_cast(trim(entity_code) AS INTEGER) AS VARCHAR), ''), coalesce(CAST(try_cast(trim(office_code) AS INTEGER) AS VARCHAR), ''), coalesce(product_code, ''), coalesce(CAST(try_cast(trim(vintage) AS INTEGER) AS VARCHAR), '')) AS key FROM legacy_balances WHERE check_id = 104
  UNION ALL
  SELECT CAST(104 AS BIGINT), 'target', concat_ws('|', coalesce(strftime(fecha_corte, '%Y-%m-%d'), ''), coalesce(CAST(entity_type AS VARCHAR), ''), coalesce(CAST(entity_code AS VARCHAR), ''), coalesce(CAST(office_code AS VARCHAR), ''), coalesce(product_code, ''), coalesce(CAST(vintage AS VARCHAR), '')) FROM migrated_balances WHERE report = 'RISK' AND format_code IN (528) AND fecha_corte <= DATE '2024-12-31'
)
SELECT check_id, side, key, count(*) AS copies FROM k GROUP BY check_id, side, key HAVING count(*) > 1
