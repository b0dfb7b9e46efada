-- Cells whose text does not fit their declared type, with the first failing rule.
WITH t AS (
  SELECT *,
         regexp_matches(trim(value), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AS is_num,
         CASE WHEN regexp_matches(trim(value), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN try_cast(trim(value) AS DOUBLE) END AS x
  FROM resolved WHERE type_name IS NOT NULL
), r AS (
  SELECT *,
         CASE WHEN type_name IN ('VALOR', 'NUMERO', 'PORCENTAJE') AND NOT coalesce(is_num, false) THEN 'not_number'
              WHEN type_name = 'NUMERO' AND x <> trunc(x) THEN 'fraction'
              WHEN type_name = 'NUMERO' AND (trunc(x) < -2147483648 OR trunc(x) > 2147483647) THEN 'overflow'
              WHEN type_name = 'FECHA' AND NOT coalesce(trunc(x) = 0, false)
                   AND (x IS NULL OR trunc(x) <= 0 OR trunc(x) > 99999999
                        OR try_strptime(lpad(CAST(CAST(trunc(x) AS BIGINT) AS VARCHAR), 8, '0'), '%d%m%Y') IS NULL) THEN 'bad_date'
              WHEN type_name = 'DESCRIPCION' AND length(value) > 250 THEN 'too_long' END AS reason
  FROM t
)
SELECT seq, submission_id, format_code, cutoff_date, entity_type, entity_code, unit_code, line_code, column_no, value, type_name, reason
FROM r WHERE reason IS NOT NULL
