-- Cells no format version can load, per format code and cut-off date.
WITH r AS (
  SELECT format_code, cutoff_date,
         (col1 IS NOT NULL)::INT + (col2 IS NOT NULL)::INT + (col3 IS NOT NULL)::INT + (col4 IS NOT NULL)::INT
       + (col5 IS NOT NULL)::INT + (col6 IS NOT NULL)::INT + (col7 IS NOT NULL)::INT + (col8 IS NOT NULL)::INT
       + (col9 IS NOT NULL)::INT + (col10 IS NOT NULL)::INT + (col11 IS NOT NULL)::INT + (col12 IS NOT NULL)::INT AS n
  FROM report_rows rr
  WHERE NOT EXISTS (SELECT 1 FROM format_versions f
                    WHERE f.format_code = rr.format_code AND f.valid_from <= rr.cutoff_date AND rr.cutoff_date <= f.valid_to)
)
SELECT format_code, cutoff_date, CAST(sum(n) AS BIGINT) AS cells, count(*) AS rows
FROM r WHERE n > 0 GROUP BY format_code, cutoff_date
