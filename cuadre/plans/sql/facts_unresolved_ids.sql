-- Facts per slice whose entity, column, unit, line or type did not resolve.
SELECT format_code, cutoff_date, entity_type, entity_code, count(*) AS facts,
       count(*) FILTER (WHERE entity_id IS NULL) AS no_entity,
       count(*) FILTER (WHERE column_id IS NULL) AS no_column,
       count(*) FILTER (WHERE unit_id IS NULL) AS no_unit,
       count(*) FILTER (WHERE line_id IS NULL) AS no_line,
       count(*) FILTER (WHERE amount_value IS NULL AND integer_value IS NULL AND date_value IS NULL AND text_value IS NULL) AS untyped
FROM facts GROUP BY format_code, cutoff_date, entity_type, entity_code
