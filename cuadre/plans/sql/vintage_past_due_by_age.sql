-- Past-due share of each loan vintage by months on book, with the share at its previous age present.
WITH ages AS (
  SELECT report, product_code, vintage,
         CAST(12 * year(fecha_corte) + month(fecha_corte) - 12 * (vintage // 100) - vintage % 100 AS INTEGER) AS months_on_book,
         sum(principal) AS principal, coalesce(sum(past_due), 0) AS past_due, CAST(sum(loans) AS BIGINT) AS loans
  FROM migrated_balances GROUP BY ALL
), shares AS (
  SELECT *, CASE WHEN principal <> 0 THEN past_due / principal END AS past_due_share FROM ages
)
SELECT *, lag(past_due_share) OVER (PARTITION BY report, product_code, vintage ORDER BY months_on_book) AS previous_share FROM shares
