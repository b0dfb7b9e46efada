-- Rows, submissions, units, lines, captured cells and arrival window per delivered slice.
SELECT format_code, cutoff_date, entity_type, entity_code,
       count(*) AS rows,
       count(DISTINCT submission_id) AS submissions,
       count(DISTINCT unit_code) AS units,
       count(DISTINCT (unit_code, line_code)) AS lines,
       CAST(sum((col1 IS NOT NULL)::INT + (col2 IS NOT NULL)::INT + (col3 IS NOT NULL)::INT + (col4 IS NOT NULL)::INT
              + (col5 IS NOT NULL)::INT + (col6 IS NOT NULL)::INT + (col7 IS NOT NULL)::INT + (col8 IS NOT NULL)::INT
              + (col9 IS NOT NULL)::INT + (col10 IS NOT NULL)::INT + (col11 IS NOT NULL)::INT + (col12 IS NOT NULL)::INT) AS BIGINT) AS cells,
       min(received_at) AS first_received,
       max(received_at) AS last_received
FROM report_rows
GROUP BY format_code, cutoff_date, entity_type, entity_code
