-- Migrated balances with their doubles as decimal(29,2), rounded from the shortest decimal text.
SELECT fecha_corte, entity_type, entity_code, office_code, product_code, vintage, report, format_code,
       CAST(CAST(principal AS VARCHAR) AS DECIMAL(29,2)) AS principal,
       CAST(CAST(past_due AS VARCHAR) AS DECIMAL(29,2)) AS past_due, loans
FROM migrated_balances
