-- One cell per non-NULL captured column of each report row.
SELECT seq, submission_id, format_code, cutoff_date, entity_type, entity_code, unit_code, line_code, 1 AS column_no, col1 AS value FROM report_rows WHERE col1 IS NOT NULL
UNION ALL
SELECT seq, submission_id, format_code, cutoff_date, entity_type, entity_code, unit_code, line_code, 2 AS column_no, col2 AS value FROM report_rows WHERE col2 IS NOT NULL
UNION ALL
SELECT seq, submission_id, format_code, cutoff_date, entity_type, entity_code, unit_code, line_code, 3 AS column_no, col3 AS value FROM report_rows WHERE col3 IS NOT NULL
UNION ALL
SELECT seq, submission_id, format_code, cutoff_date, entity_type, entity_code, unit_code, line_code, 4 AS column_no, col4 AS value FROM report_rows WHERE col4 IS NOT NULL
UNION ALL
SELECT seq, submission_id, format_code, cutoff_date, entity_type, entity_code, unit_code, line_code, 5 AS column_no, col5 AS value FROM report_rows WHERE col5 IS NOT NULL
UNION ALL
SELECT seq, submission_id, format_code, cutoff_date, entity_type, entity_code, unit_code, line_code, 6 AS column_no, col6 AS value FROM report_rows WHERE col6 IS NOT NULL
UNION ALL
SELECT seq, submission_id, format_code, cutoff_date, entity_type, entity_code, unit_code, line_code, 7 AS column_no, col7 AS value FROM report_rows WHERE col7 IS NOT NULL
UNION ALL
SELECT seq, submission_id, format_code, cutoff_date, entity_type, entity_code, unit_code, line_code, 8 AS column_no, col8 AS value FROM report_rows WHERE col8 IS NOT NULL
UNION ALL
SELECT seq, submission_id, format_code, cutoff_date, entity_type, entity_code, unit_code, line_code, 9 AS column_no, col9 AS value FROM report_rows WHERE col9 IS NOT NULL
UNION ALL
SELECT seq, submission_id, format_code, cutoff_date, entity_type, entity_code, unit_code, line_code, 10 AS column_no, col10 AS value FROM report_rows WHERE col10 IS NOT NULL
UNION ALL
SELECT seq, submission_id, format_code, cutoff_date, entity_type, entity_code, unit_code, line_code, 11 AS column_no, col11 AS value FROM report_rows WHERE col11 IS NOT NULL
UNION ALL
SELECT seq, submission_id, format_code, cutoff_date, entity_type, entity_code, unit_code, line_code, 12 AS column_no, col12 AS value FROM report_rows WHERE col12 IS NOT NULL
