-- Loaded amounts per slice, capture unit and column.
SELECT format_code, cutoff_date, entity_type, entity_code, unit_id, column_id,
       sum(amount_value) AS amount_total, count(amount_value) AS amount_cells,
       sum(CAST(integer_value AS BIGINT)) AS integer_total
FROM facts GROUP BY format_code, cutoff_date, entity_type, entity_code, unit_id, column_id
