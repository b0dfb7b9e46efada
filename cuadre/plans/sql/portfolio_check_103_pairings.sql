-- Check 103: full outer pairing of the legacy portfolio extract with formats 412 and 455 on date and keys.
WITH s AS (
  SELECT coalesce(try_cast(tie_fecha AS DATE), CAST(try_cast(tie_fecha AS TIMESTAMP) AS DATE)) AS cutoff_date,
         try_cast(trim(entity_type) AS INTEGER) AS entity_type, try_cast(trim(entity_code) AS INTEGER) AS entity_code,
         try_cast(trim(office_code) AS INTEGER) AS office_code, product_code, try_cast(trim(vintage) AS INTEGER) AS vintage,
         try_cast(trim(principal) AS DECIMAL(29,2)) AS principal, try_cast(trim(past_due) AS DECIMAL(29,2)) AS past_due,
         try_cast(trim(loans) AS BIGINT) AS loans
  FROM legacy_balances WHERE check_id = 103
), t AS (
  SELECT fecha_corte AS cutoff_date_tgt, entity_type AS entity_type_tgt, entity_code AS entity_code_tgt,
         office_code AS office_code_tgt, product_code AS product_code_tgt, vintage AS vintage_tgt,
         CAST(CAST(principal AS VARCHAR) AS DECIMAL(29,2)) AS principal_tgt,
         CAST(CAST(past_due AS VARCHAR) AS DECIMAL(29,2)) AS past_due_tgt, loans AS loans_tgt
  FROM migrated_balances WHERE report = 'PORTFOLIO' AND format_code IN (412, 455) AND fecha_corte <= DATE '2024-12-31'
)
SELECT cutoff_date, entity_type, entity_code, office_code, product_code, vintage, principal, past_due, loans, cutoff_date_tgt, entity_type_tgt, entity_code_tgt, office_code_tgt, product_code_tgt, vintage_tgt, principal_tgt, past_due_tgt, loans_tgt
FROM s FULL OUTER JOIN t ON s.cutoff_date = t.cutoff_date_tgt AND s.entity_type = t.entity_type_tgt AND s.entity_code = t.entity_code_tgt AND s.office_code = t.office_code_tgt AND s.product_code = t.product_code_tgt AND s.vintage = t.vintage_tgt AND s.past_due = t.past_due_tgt AND s.loans = t.loans_tgt
