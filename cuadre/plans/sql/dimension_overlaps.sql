-- Pairs of dimension versions with equal natural key whose validity intervals share a day.
WITH pairs AS (
  SELECT 'format_versions' AS dimension, CAST(a.format_code AS VARCHAR) AS natural_key, a.format_id AS first_id, b.format_id AS second_id,
         a.valid_from AS a_from, a.valid_to AS a_to, b.valid_from AS b_from, b.valid_to AS b_to
  FROM format_versions a JOIN format_versions b ON a.format_code = b.format_code AND a.format_id < b.format_id
  UNION ALL
  SELECT 'format_columns', a.format_id || '|' || a.column_no, a.column_id, b.column_id, a.valid_from, a.valid_to, b.valid_from, b.valid_to
  FROM format_columns a JOIN format_columns b ON a.format_id = b.format_id AND a.column_no = b.column_no AND a.column_id < b.column_id
  UNION ALL
  SELECT 'capture_units', a.format_id || '|' || a.unit_code, a.unit_id, b.unit_id, a.valid_from, a.valid_to, b.valid_from, b.valid_to
  FROM capture_units a JOIN capture_units b ON a.format_id = b.format_id AND a.unit_code = b.unit_code AND a.unit_id < b.unit_id
  UNION ALL
  SELECT 'unit_lines', a.format_id || '|' || a.unit_id || '|' || a.line_code, a.line_id, b.line_id, a.valid_from, a.valid_to, b.valid_from, b.valid_to
  FROM unit_lines a JOIN unit_lines b ON a.format_id = b.format_id AND a.unit_id = b.unit_id AND a.line_code = b.line_code AND a.line_id < b.line_id
)
SELECT dimension, natural_key, first_id, second_id,
       greatest(a_from, b_from) AS overlap_from,
       CASE WHEN a_to IS NULL THEN b_to WHEN b_to IS NULL THEN a_to ELSE least(a_to, b_to) END AS overlap_to
FROM pairs
WHERE a_from <= coalesce(b_to, DATE '9999-12-31') AND b_from <= coalesce(a_to, DATE '9999-12-31')
