-- Format version valid on each delivered (format code, cut-off date); NULL when none is.
WITH p AS (SELECT DISTINCT format_code, cutoff_date FROM report_rows)
SELECT p.format_code, p.cutoff_date, f.format_id
FROM p LEFT JOIN format_versions f
  ON f.format_code = p.format_code AND f.valid_from <= p.cutoff_date AND p.cutoff_date <= f.valid_to
