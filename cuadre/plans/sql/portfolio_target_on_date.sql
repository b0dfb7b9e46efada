-- Check 101's target query on cut-off 2024-06-30 with operator '='.
SELECT fecha_corte, entity_type, entity_code, office_code, product_code, vintage, principal, past_due, loans
FROM migrated_balances
WHERE report = 'PORTFOLIO' AND format_code IN (311, 322) AND fecha_corte = DATE '2024-06-30'
