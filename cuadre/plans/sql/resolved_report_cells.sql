-- Every captured cell resolved through the seven dimensions valid on its cut-off date.
WITH cells AS (
    SELECT seq, submission_id, format_code, cutoff_date, entity_type, entity_code, unit_code, line_code, 1 AS column_no, col1 AS value, col1 AS row_col1 FROM report_rows WHERE col1 IS NOT NULL
    UNION ALL
    SELECT seq, submission_id, format_code, cutoff_date, entity_type, entity_code, unit_code, line_code, 2 AS column_no, col2 AS value, col1 AS row_col1 FROM report_rows WHERE col2 IS NOT NULL
    UNION ALL
    SELECT seq, submission_id, format_code, cutoff_date, entity_type, entity_code, unit_code, line_code, 3 AS column_no, col3 AS value, col1 AS row_col1 FROM report_rows WHERE col3 IS NOT NULL
    UNION ALL
    SELECT seq, submission_id, format_code, cutoff_date, entity_type, entity_code, unit_code, line_code, 4 AS column_no, col4 AS value, col1 AS row_col1 FROM report_rows WHERE col4 IS NOT NULL
    UNION ALL
    SELECT seq, submission_id, format_code, cutoff_date, entity_type, entity_code, unit_code, line_code, 5 AS column_no, col5 AS value, col1 AS row_col1 FROM report_rows WHERE col5 IS NOT NULL
    UNION ALL
    SELECT seq, submission_id, format_code, cutoff_date, entity_type, entity_code, unit_code, line_code, 6 AS column_no, col6 AS value, col1 AS row_col1 FROM report_rows WHERE col6 IS NOT NULL
    UNION ALL
    SELECT seq, submission_id, format_code, cutoff_date, entity_type, entity_code, unit_code, line_code, 7 AS column_no, col7 AS value, col1 AS row_col1 FROM report_rows WHERE col7 IS NOT NULL
    UNION ALL
    SELECT seq, submission_id, format_code, cutoff_date, entity_type, entity_code, unit_code, line_code, 8 AS column_no, col8 AS value, col1 AS row_col1 FROM report_rows WHERE col8 IS NOT NULL
    UNION ALL
    SELECT seq, submission_id, format_code, cutoff_date, entity_type, entity_code, unit_code, line_code, 9 AS column_no, col9 AS value, col1 AS row_col1 FROM report_rows WHERE col9 IS NOT NULL
    UNION ALL
    SELECT seq, submission_id, format_code, cutoff_date, entity_type, entity_code, unit_code, line_code, 10 AS column_no, col10 AS value, col1 AS row_col1 FROM report_rows WHERE col10 IS NOT NULL
    UNION ALL
    SELECT seq, submission_id, format_code, cutoff_date, entity_type, entity_code, unit_code, line_code, 11 AS column_no, col11 AS value, col1 AS row_col1 FROM report_rows WHERE col11 IS NOT NULL
    UNION ALL
    SELECT seq, submission_id, format_code, cutoff_date, entity_type, entity_code, unit_code, line_code, 12 AS column_no, col12 AS value, col1 AS row_col1 FROM report_rows WHERE col12 IS NOT NULL
), resolved AS (
  SELECT c.*, f.format_id, e.entity_id, fc.column_id, u.unit_id, l.line_id, uct.type_id, ct.type_name
  FROM cells c
  JOIN format_versions f ON f.format_code = c.format_code AND f.valid_from <= c.cutoff_date AND c.cutoff_date <= f.valid_to
  LEFT JOIN entities e ON e.entity_type = c.entity_type AND e.entity_code = c.entity_code
  LEFT JOIN format_columns fc ON fc.format_id = f.format_id AND fc.column_no = c.column_no
       AND fc.valid_from <= c.cutoff_date AND c.cutoff_date <= fc.valid_to
  LEFT JOIN capture_units u ON u.format_id = f.format_id AND u.unit_code = c.unit_code
       AND u.valid_from <= c.cutoff_date AND c.cutoff_date <= u.valid_to
  LEFT JOIN unit_lines l ON l.format_id = f.format_id AND l.unit_id = u.unit_id AND l.line_code = c.line_code
       AND l.valid_from <= c.cutoff_date AND c.cutoff_date <= l.valid_to
  LEFT JOIN unit_column_types uct ON uct.unit_id = u.unit_id AND uct.column_id = fc.column_id
       AND uct.valid_from <= c.cutoff_date AND c.cutoff_date <= uct.valid_to
  LEFT JOIN cell_types ct ON ct.type_id = uct.type_id
)
SELECT * FROM resolved
