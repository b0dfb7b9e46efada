-- Each distinct first-column text read as a ddMMyyyy number that may have lost its leading zero.
WITH v AS (SELECT DISTINCT col1 AS value FROM report_rows WHERE col1 IS NOT NULL),
n AS (
  SELECT value,
         trunc(CASE WHEN regexp_matches(trim(value), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN try_cast(trim(value) AS DOUBLE) END) AS w
  FROM v
)
SELECT value,
       CASE WHEN w > 0 AND w <= 99999999
            THEN CAST(try_strptime(lpad(CAST(CAST(w AS BIGINT) AS VARCHAR), 8, '0'), '%d%m%Y') AS DATE) END AS date_value
FROM n
