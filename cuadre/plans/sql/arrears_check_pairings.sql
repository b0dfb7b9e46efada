-- Check 102: legacy arrears extract against migrated format 347 up to 2024-12-31; the loan count is a key.
WITH s AS (
  SELECT coalesce(try_cast(tie_fecha AS DATE), CAST(try_cast(tie_fecha AS TIMESTAMP) AS DATE)) AS cutoff_date,
         try_cast(trim(entity_type) AS INTEGER) AS entity_type, try_cast(trim(entity_code) AS INTEGER) AS entity_code,
         try_cast(trim(office_code) AS INTEGER) AS office_code, product_code, try_cast(trim(vintage) AS INTEGER) AS vintage,
         try_cast(trim(principal) AS DECIMAL(29,2)) AS principal, try_cast(trim(past_due) AS DECIMAL(29,2)) AS past_due,
         try_cast(trim(loans) AS BIGINT) AS loans
  FROM legacy_balances WHERE check_id = 102
), t AS (
  SELECT fecha_corte AS cutoff_date_tgt, entity_type AS entity_type_tgt, entity_code AS entity_code_tgt,
         office_code AS office_code_tgt, product_code AS product_code_tgt, vintage AS vintage_tgt,
         CAST(CAST(principal AS VARCHAR) AS DECIMAL(29,2)) AS principal_tgt,
         CAST(CAST(past_due AS VARCHAR) AS DECIMAL(29,2)) AS past_due_tgt, loans AS loans_tgt
  FROM migrated_balances
  WHERE report = 'ARREARS' AND format_code IN (347) AND fecha_corte <= DATE '2024-12-31'
)
SELECT cutoff_date, entity_type, entity_code, office_code, product_code, vintage, principal, past_due, loans, cutoff_date_tgt, entity_type_tgt, entity_code_tgt, office_code_tgt, product_code_tgt, vintage_tgt, principal_tgt, past_due_tgt, loans_tgt,
       CASE WHEN cutoff_date = cutoff_date_tgt AND entity_type = entity_type_tgt AND entity_code = entity_code_tgt AND office_code = office_code_tgt AND product_code = product_code_tgt AND vintage = vintage_tgt AND loans = loans_tgt AND abs(coalesce(past_due, 0) - coalesce(past_due_tgt, 0)) <= 0.10 AND abs(coalesce(principal, 0) - coalesce(principal_tgt, 0)) <= 0.10 THEN 'match'
            WHEN entity_type_tgt IS NULL AND entity_code_tgt IS NULL AND office_code_tgt IS NULL AND (product_code_tgt IS NULL OR product_code_tgt = '') AND vintage_tgt IS NULL AND principal_tgt IS NULL AND past_due_tgt IS NULL AND loans_tgt IS NULL THEN 'missing'
            WHEN (entity_type_tgt IS NOT NULL AND entity_type IS NULL) OR (entity_code_tgt IS NOT NULL AND entity_code IS NULL) OR (office_code_tgt IS NOT NULL AND office_code IS NULL) OR (product_code_tgt IS NOT NULL AND (product_code IS NULL OR product_code = '')) OR (vintage_tgt IS NOT NULL AND vintage IS NULL) OR (principal_tgt IS NOT NULL AND principal IS NULL) OR (past_due_tgt IS NOT NULL AND past_due IS NULL) OR (loans_tgt IS NOT NULL AND loans IS NULL) THEN 'extra'
            ELSE 'mismatch' END AS status
FROM s FULL OUTER JOIN t ON s.cutoff_date = t.cutoff_date_tgt AND s.entity_type = t.entity_type_tgt AND s.entity_code = t.entity_code_tgt AND s.office_code = t.office_code_tgt AND s.product_code = t.product_code_tgt AND s.vintage = t.vintage_tgt AND s.loans = t.loans_tgt
