-- Gaps between consecutive versions of a format, and versions without an end.
WITH v AS (
  SELECT format_code, valid_from, valid_to,
         lead(valid_from) OVER (PARTITION BY format_code ORDER BY valid_from, format_id) AS next_from
  FROM format_versions
)
SELECT format_code, 'gap' AS issue, CAST(valid_to + INTERVAL 1 DAY AS DATE) AS gap_from, CAST(next_from - INTERVAL 1 DAY AS DATE) AS gap_to
FROM v WHERE next_from > valid_to + INTERVAL 1 DAY
UNION ALL
SELECT format_code, 'null_end', valid_from, CAST(NULL AS DATE) FROM format_versions WHERE valid_to IS NULL
