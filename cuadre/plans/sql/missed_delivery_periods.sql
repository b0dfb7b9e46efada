-- Per entity and format, the runs of calendar dates without a delivery after the first one.
WITH calendar AS (
  SELECT cutoff_date AS day, row_number() OVER (ORDER BY cutoff_date) AS place
  FROM (SELECT DISTINCT cutoff_date FROM report_rows WHERE cutoff_date IS NOT NULL)
), series AS (
  SELECT format_code, entity_type, entity_code, min(cutoff_date) AS first_day, list(DISTINCT cutoff_date) AS days
  FROM report_rows GROUP BY ALL
), missing AS (
  SELECT s.*, c.day, c.place - row_number() OVER (PARTITION BY format_code, entity_type, entity_code ORDER BY c.day) AS run
  FROM series s JOIN calendar c ON c.day > s.first_day AND NOT list_contains(s.days, c.day)
)
SELECT format_code, entity_type, entity_code,
       list_max(list_filter(any_value(days), lambda d: d < min(day))) AS last_delivered,
       min(day) AS gap_from, max(day) AS gap_to, count(*) AS periods,
       max(day) = (SELECT max(day) FROM calendar) AS still_open
FROM missing
GROUP BY format_code, entity_type, entity_code, run
