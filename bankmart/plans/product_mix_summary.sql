-- Accounts per type, product, status and currency with the exact mean interest rate (DuckDB).
WITH acc AS (SELECT DISTINCT * FROM deposit_accounts), g AS (
  SELECT account_type, product_name, status, currency, count(*) AS account_count,
         count(*) FILTER (WHERE status = 'CLOSED' AND close_date IS NULL) AS closed_without_date,
         CAST(sum(interest_rate) * 100 AS HUGEINT) AS n, count(interest_rate) * 100 AS d
  FROM acc GROUP BY 1, 2, 3, 4
)
SELECT account_type, product_name, status, currency, account_count, closed_without_date,
       CAST(CASE WHEN d = 0 THEN NULL ELSE CAST((abs(n) * 200 + d) // (2 * d) * (CASE WHEN n < 0 THEN -1 ELSE 1 END) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(38,2)) AS avg_interest_rate
FROM g
