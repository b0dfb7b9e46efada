-- Facts of two slices of the busiest entity, matched through format versions and entity ids.
WITH hot AS (
  SELECT entity_type, entity_code FROM report_rows GROUP BY entity_type, entity_code
  ORDER BY count(*) DESC, entity_type, entity_code LIMIT 1
), wanted AS (
  SELECT 311 AS format_code, DATE '2024-06-30' AS cutoff_date, entity_type, entity_code FROM hot
  UNION ALL SELECT 322, DATE '2023-12-31', entity_type, entity_code FROM hot
), ids AS (
  SELECT DISTINCT fv.format_id, e.entity_id, w.cutoff_date
  FROM wanted w JOIN format_versions fv ON fv.format_code = w.format_code
  JOIN entities e ON e.entity_type = w.entity_type AND e.entity_code = w.entity_code
)
SELECT f.* FROM facts f
WHERE EXISTS (SELECT 1 FROM ids i WHERE i.format_id = f.format_id AND i.entity_id = f.entity_id AND i.cutoff_date = f.cutoff_date)
