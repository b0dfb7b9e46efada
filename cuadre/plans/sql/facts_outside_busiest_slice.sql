-- Facts left after removing format 311 on 2024-06-30 of the entity with the most report rows.
WITH hot AS (
  SELECT entity_type, entity_code FROM report_rows GROUP BY entity_type, entity_code
  ORDER BY count(*) DESC, entity_type, entity_code LIMIT 1
)
SELECT f.* FROM facts f
WHERE NOT (f.format_code = 311 AND f.cutoff_date = DATE '2024-06-30'
           AND f.entity_type = (SELECT entity_type FROM hot) AND f.entity_code = (SELECT entity_code FROM hot))
