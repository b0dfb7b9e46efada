-- Per pairing, whether the target side is empty in every non-date column.
SELECT * EXCLUDE (status),
       coalesce(entity_type_tgt IS NULL AND entity_code_tgt IS NULL AND office_code_tgt IS NULL
                AND (product_code_tgt IS NULL OR product_code_tgt = '') AND vintage_tgt IS NULL
                AND principal_tgt IS NULL AND past_due_tgt IS NULL AND loans_tgt IS NULL, false) AS is_missing
FROM pairings
