-- Report rows with every captured column read as a decimal number, NULL otherwise.
SELECT load_id, submission_id, format_code, cutoff_date, entity_type, entity_code, unit_code, line_code, seq, received_at,
       CASE WHEN regexp_matches(trim(col1), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN try_cast(trim(col1) AS DOUBLE) END AS col1,
       CASE WHEN regexp_matches(trim(col2), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN try_cast(trim(col2) AS DOUBLE) END AS col2,
       CASE WHEN regexp_matches(trim(col3), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN try_cast(trim(col3) AS DOUBLE) END AS col3,
       CASE WHEN regexp_matches(trim(col4), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN try_cast(trim(col4) AS DOUBLE) END AS col4,
       CASE WHEN regexp_matches(trim(col5), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN try_cast(trim(col5) AS DOUBLE) END AS col5,
       CASE WHEN regexp_matches(trim(col6), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN try_cast(trim(col6) AS DOUBLE) END AS col6,
       CASE WHEN regexp_matches(trim(col7), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN try_cast(trim(col7) AS DOUBLE) END AS col7,
       CASE WHEN regexp_matches(trim(col8), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN try_cast(trim(col8) AS DOUBLE) END AS col8,
       CASE WHEN regexp_matches(trim(col9), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN try_cast(trim(col9) AS DOUBLE) END AS col9,
       CASE WHEN regexp_matches(trim(col10), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN try_cast(trim(col10) AS DOUBLE) END AS col10,
       CASE WHEN regexp_matches(trim(col11), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN try_cast(trim(col11) AS DOUBLE) END AS col11,
       CASE WHEN regexp_matches(trim(col12), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN try_cast(trim(col12) AS DOUBLE) END AS col12
FROM report_rows
