-- Closing balance per account and month from the last successful transaction (DuckDB).
WITH cur AS (SELECT * FROM txn_feed QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC) = 1
), t AS (
  SELECT * FROM cur WHERE status = 'SUCCESS' AND transaction_at IS NOT NULL AND balance_after IS NOT NULL
)
SELECT account_id, CAST(year(transaction_at) AS INTEGER) AS year, CAST(month(transaction_at) AS INTEGER) AS month,
       arg_max(balance_after, (transaction_at, transaction_id)) AS closing_balance,
       arg_max(transaction_id, (transaction_at, transaction_id)) AS last_transaction_id, count(*) AS txn_count
FROM t GROUP BY 1, 2, 3
