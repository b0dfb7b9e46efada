-- Loaded amounts by entity type, format and cut-off date.
SELECT entity_type, format_code, cutoff_date, count(DISTINCT entity_code) AS entities,
       count(*) AS facts, sum(amount_value) AS amount_total
FROM facts GROUP BY entity_type, format_code, cutoff_date
