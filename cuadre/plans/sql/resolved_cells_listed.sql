-- Resolved cells with their ids and type name.
SELECT seq, submission_id, format_code, cutoff_date, entity_type, entity_code, unit_code, line_code, column_no, value,
       format_id, entity_id, column_id, unit_id, line_id, type_id, type_name
FROM resolved
