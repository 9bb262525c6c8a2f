-- Successful count and exact mean closing balance per account type and product (DuckDB).
WITH cur AS (
  SELECT * FROM txn_feed QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC) = 1
), acc AS (SELECT DISTINCT * FROM deposit_accounts), g AS (
  SELECT a.account_type, a.product_name, count(*) AS txn_count,
         CAST(sum(t.balance_after) * 100 AS HUGEINT) AS n, count(t.balance_after) * 100 AS d
  FROM cur t JOIN acc a ON t.account_id = a.account_id WHERE t.status = 'SUCCESS' GROUP BY 1, 2
)
SELECT account_type, product_name, txn_count,
       CAST(CASE WHEN d = 0 THEN NULL
            ELSE CAST((CASE WHEN (n < 0) <> (d < 0) THEN -1 ELSE 1 END) * ((abs(n) * 200 + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * 0.01
       END AS DECIMAL(38,2)) AS avg_balance
FROM g
