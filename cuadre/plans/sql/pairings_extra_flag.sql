-- Per pairing, whether the target has a value the source lacks.
SELECT * EXCLUDE (status),
       coalesce((entity_type_tgt IS NOT NULL AND entity_type IS NULL) OR (entity_code_tgt IS NOT NULL AND entity_code IS NULL)
             OR (office_code_tgt IS NOT NULL AND office_code IS NULL)
             OR (product_code_tgt IS NOT NULL AND (product_code IS NULL OR product_code = ''))
             OR (vintage_tgt IS NOT NULL AND vintage IS NULL) OR (principal_tgt IS NOT NULL AND principal IS NULL)
             OR (past_due_tgt IS NOT NULL AND past_due IS NULL) OR (loans_tgt IS NOT NULL AND loans IS NULL), false) AS is_extra
FROM pairings
