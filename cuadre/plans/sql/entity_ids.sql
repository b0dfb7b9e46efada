-- Surrogate entity id of each delivered (entity type, entity code), with its row count.
WITH p AS (SELECT entity_type, entity_code, count(*) AS rows FROM report_rows GROUP BY entity_type, entity_code)
SELECT p.entity_type, p.entity_code, e.entity_id, p.rows
FROM p LEFT JOIN entities e ON e.entity_type = p.entity_type AND e.entity_code = p.entity_code
