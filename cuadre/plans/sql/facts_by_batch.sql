-- Facts, slices and value kinds each batch produced.
SELECT batch_id, count(*) AS facts,
       count(DISTINCT (format_code, cutoff_date, entity_type, entity_code)) AS slices,
       count(amount_value) AS amounts, count(integer_value) AS integers,
       count(date_value) AS dates, count(text_value) AS texts,
       count(*) FILTER (WHERE amount_value IS NULL AND integer_value IS NULL AND date_value IS NULL AND text_value IS NULL) AS untyped
FROM facts GROUP BY batch_id
