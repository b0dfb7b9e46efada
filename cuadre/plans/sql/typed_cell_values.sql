-- Cells that yield facts, with the slot their declared type names.
WITH t AS (
  SELECT *,
         CASE WHEN regexp_matches(trim(value), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN try_cast(trim(value) AS DOUBLE) END AS x,
         trunc(CASE WHEN regexp_matches(trim(row_col1), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN try_cast(trim(row_col1) AS DOUBLE) END) AS d
  FROM resolved
)
SELECT seq, submission_id, format_code, cutoff_date, entity_type, entity_code, unit_code, line_code, column_no, value, type_name,
       CASE WHEN type_name = 'VALOR' THEN x END AS amount_value,
       CASE WHEN type_name = 'NUMERO' AND trunc(x) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(x) AS INTEGER) END AS integer_value,
       CASE WHEN type_name = 'FECHA' AND trunc(x) <> 0 AND d > 0 AND d <= 99999999
            THEN CAST(try_strptime(lpad(CAST(CAST(d AS BIGINT) AS VARCHAR), 8, '0'), '%d%m%Y') AS DATE) END AS date_value,
       CASE WHEN type_name = 'DESCRIPCION' THEN substring(value, 1, 250) END AS text_value
FROM t WHERE x IS NOT NULL OR type_name = 'DESCRIPCION'
