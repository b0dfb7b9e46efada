-- Cell facts a clean load of every report row stores, with the batch id of each slice's file.
WITH cells AS (
    SELECT seq, submission_id, format_code, cutoff_date, entity_type, entity_code, unit_code, line_code, 1 AS column_no, col1 AS value, col1 AS row_col1 FROM report_rows WHERE col1 IS NOT NULL
    UNION ALL
    SELECT seq, submission_id, format_code, cutoff_date, entity_type, entity_code, unit_code, line_code, 2 AS column_no, col2 AS value, col1 AS row_col1 FROM report_rows WHERE col2 IS NOT NULL
    UNION ALL
    SELECT seq, submission_id, format_code, cutoff_date, entity_type, entity_code, unit_code, line_code, 3 AS column_no, col3 AS value, col1 AS row_col1 FROM report_rows WHERE col3 IS NOT NULL
    UNION ALL
    SELECT seq, submission_id, format_code, cutoff_date, entity_type, entity_code, unit_code, line_code, 4 AS column_no, col4 AS value, col1 AS row_col1 FROM report_rows WHERE col4 IS NOT NULL
    UNION ALL
    SELECT seq, submission_id, format_code, cutoff_date, entity_type, entity_code, unit_code, line_code, 5 AS column_no, col5 AS value, col1 AS row_col1 FROM report_rows WHERE col5 IS NOT NULL
    UNION ALL
    SELECT seq, submission_id, format_code, cutoff_date, entity_type, entity_code, unit_code, line_code, 6 AS column_no, col6 AS value, col1 AS row_col1 FROM report_rows WHERE col6 IS NOT NULL
    UNION ALL
    SELECT seq, submission_id, format_code, cutoff_date, entity_type, entity_code, unit_code, line_code, 7 AS column_no, col7 AS value, col1 AS row_col1 FROM report_rows WHERE col7 IS NOT NULL
    UNION ALL
    SELECT seq, submission_id, format_code, cutoff_date, entity_type, entity_code, unit_code, line_code, 8 AS column_no, col8 AS value, col1 AS row_col1 FROM report_rows WHERE col8 IS NOT NULL
    UNION ALL
    SELECT seq, submission_id, format_code, cutoff_date, entity_type, entity_code, unit_code, line_code, 9 AS column_no, col9 AS value, col1 AS row_col1 FROM report_rows WHERE col9 IS NOT NULL
    UNION ALL
    SELECT seq, submission_id, format_code, cutoff_date, entity_type, entity_code, unit_code, line_code, 10 AS column_no, col10 AS value, col1 AS row_col1 FROM report_rows WHERE col10 IS NOT NULL
    UNION ALL
    SELECT seq, submission_id, format_code, cutoff_date, entity_type, entity_code, unit_code, line_code, 11 AS column_no, col11 AS value, col1 AS row_col1 FROM report_rows WHERE col11 IS NOT NULL
    UNION ALL
    SELECT seq, submission_id, format_code, cutoff_date, entity_type, entity_code, unit_code, line_code, 12 AS column_no, col12 AS value, col1 AS row_col1 FROM report_rows WHERE col12 IS NOT NULL
), resolved AS (
  SELECT c.*, f.format_id, e.entity_id, fc.column_id, u.unit_id, l.line_id, uct.type_id, ct.type_name
  FROM cells c
  JOIN format_versions f ON f.format_code = c.format_code AND f.valid_from <= c.cutoff_date AND c.cutoff_date <= f.valid_to
  LEFT JOIN entities e ON e.entity_type = c.entity_type AND e.entity_code = c.entity_code
  LEFT JOIN format_columns fc ON fc.format_id = f.format_id AND fc.column_no = c.column_no
       AND fc.valid_from <= c.cutoff_date AND c.cutoff_date <= fc.valid_to
  LEFT JOIN capture_units u ON u.format_id = f.format_id AND u.unit_code = c.unit_code
       AND u.valid_from <= c.cutoff_date AND c.cutoff_date <= u.valid_to
  LEFT JOIN unit_lines l ON l.format_id = f.format_id AND l.unit_id = u.unit_id AND l.line_code = c.line_code
       AND l.valid_from <= c.cutoff_date AND c.cutoff_date <= l.valid_to
  LEFT JOIN unit_column_types uct ON uct.unit_id = u.unit_id AND uct.column_id = fc.column_id
       AND uct.valid_from <= c.cutoff_date AND c.cutoff_date <= uct.valid_to
  LEFT JOIN cell_types ct ON ct.type_id = uct.type_id
), typed AS (
  SELECT *,
         CASE WHEN regexp_matches(trim(value), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN try_cast(trim(value) AS DOUBLE) END AS x,
         trunc(CASE WHEN regexp_matches(trim(row_col1), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN try_cast(trim(row_col1) AS DOUBLE) END) AS d
  FROM resolved
), kept AS (
  SELECT * FROM typed WHERE x IS NOT NULL OR type_name = 'DESCRIPCION'
), registered AS (
  SELECT cutoff_date, entity_type, entity_code, submission_id, min(batch_id) AS batch_id
  FROM batch_registry WHERE process_no = 8 AND process = 'VINTAGE_LOAD'
  GROUP BY cutoff_date, entity_type, entity_code, submission_id
), files AS (
  SELECT DISTINCT cutoff_date, entity_type, entity_code, submission_id FROM report_rows
), file_ids AS (
  SELECT f.cutoff_date, f.entity_type, f.entity_code, f.submission_id,
         CASE WHEN r.batch_id IS NOT NULL THEN r.batch_id
              ELSE (SELECT max(batch_id) FROM batch_registry)
                   + row_number() OVER (PARTITION BY r.batch_id IS NULL
                                        ORDER BY f.cutoff_date, f.entity_type, f.entity_code, f.submission_id) END AS batch_id
  FROM files f LEFT JOIN registered r USING (cutoff_date, entity_type, entity_code, submission_id)
), slice_ids AS (
  SELECT s.format_code, s.cutoff_date, s.entity_type, s.entity_code, i.batch_id
  FROM (SELECT format_code, cutoff_date, entity_type, entity_code, min(submission_id) AS submission_id
        FROM report_rows GROUP BY format_code, cutoff_date, entity_type, entity_code) s
  LEFT JOIN file_ids i USING (cutoff_date, entity_type, entity_code, submission_id)
)
SELECT k.format_id, k.entity_id, k.column_id, k.unit_id, k.line_id, k.cutoff_date,
       CASE WHEN type_name = 'VALOR' THEN x END AS amount_value,
       CASE WHEN type_name = 'NUMERO' AND trunc(x) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(x) AS INTEGER) END AS integer_value,
       CASE WHEN type_name = 'FECHA' AND trunc(x) <> 0 AND d > 0 AND d <= 99999999
            THEN CAST(try_strptime(lpad(CAST(CAST(d AS BIGINT) AS VARCHAR), 8, '0'), '%d%m%Y') AS DATE) END AS date_value,
       CASE WHEN type_name = 'DESCRIPCION' THEN substring(value, 1, 250) END AS text_value,
       b.batch_id, CAST(NULL AS BIGINT) AS update_batch_id, 1 AS severity,
       k.format_code, k.entity_type, k.entity_code
FROM kept k LEFT JOIN slice_ids b USING (format_code, cutoff_date, entity_type, entity_code)
