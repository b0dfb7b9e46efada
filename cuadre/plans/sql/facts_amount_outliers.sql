-- Amounts more than 5 robust deviations from the median of their line, column and date.
WITH f AS (
  SELECT format_code, line_id, column_id, cutoff_date, entity_id, entity_type, entity_code, amount_value
  FROM facts WHERE amount_value IS NOT NULL AND line_id IS NOT NULL AND column_id IS NOT NULL
), g AS (
  SELECT format_code, line_id, column_id, cutoff_date, median(amount_value) AS median
  FROM f GROUP BY format_code, line_id, column_id, cutoff_date HAVING count(*) >= 5
), d AS (
  SELECT f.*, g.median, abs(f.amount_value - g.median) AS dev FROM f JOIN g USING (format_code, line_id, column_id, cutoff_date)
), m AS (
  SELECT format_code, line_id, column_id, cutoff_date, median(dev) AS mad FROM d GROUP BY format_code, line_id, column_id, cutoff_date
)
SELECT format_code, line_id, column_id, cutoff_date, entity_id, entity_type, entity_code, amount_value, median, mad,
       dev / (1.4826 * mad) AS score
FROM d JOIN m USING (format_code, line_id, column_id, cutoff_date)
WHERE mad > 0 AND dev / (1.4826 * mad) > 5
