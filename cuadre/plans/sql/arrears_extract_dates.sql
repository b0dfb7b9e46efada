-- Check 102's extract with its first column as a date and the rest as delivered text.
SELECT coalesce(try_cast(tie_fecha AS DATE), CAST(try_cast(tie_fecha AS TIMESTAMP) AS DATE)) AS cutoff_date,
       entity_type, entity_code, office_code, product_code, vintage, principal, past_due, loans
FROM legacy_balances WHERE check_id = 102
