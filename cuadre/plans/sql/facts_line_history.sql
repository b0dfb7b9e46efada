-- Each line's amount per cut-off date and its change from the previous reported date.
WITH t AS (
  SELECT entity_id, format_code, line_id, column_id, cutoff_date, sum(amount_value) AS amount
  FROM facts
  WHERE amount_value IS NOT NULL AND entity_id IS NOT NULL AND line_id IS NOT NULL AND column_id IS NOT NULL
  GROUP BY entity_id, format_code, line_id, column_id, cutoff_date
)
SELECT *, amount - previous_amount AS change FROM (
  SELECT entity_id, format_code, line_id, column_id, cutoff_date, amount,
         lag(cutoff_date) OVER w AS previous_date, lag(amount) OVER w AS previous_amount
  FROM t WINDOW w AS (PARTITION BY entity_id, format_code, line_id, column_id ORDER BY cutoff_date)
)
