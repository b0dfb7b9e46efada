-- Each cell with the first column of every wide row sharing its slice, unit, line and row number.
WITH cells AS (
  SELECT seq, submission_id, format_code, cutoff_date, entity_type, entity_code, unit_code, line_code, column_no, value
  FROM resolved_src
)
SELECT c.*, w.col1 AS sibling_col1
FROM cells c LEFT JOIN report_rows w
  ON w.format_code = c.format_code AND w.cutoff_date = c.cutoff_date AND w.entity_type = c.entity_type
 AND w.entity_code = c.entity_code AND w.unit_code = c.unit_code AND w.line_code = c.line_code AND w.seq = c.seq
