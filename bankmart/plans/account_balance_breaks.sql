-- Successful transactions whose opening balance differs from the account's previous closing balance (DuckDB).
WITH cur AS (
  SELECT * FROM txn_feed QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC) = 1
), t AS (
  SELECT account_id, transaction_id, transaction_at, balance_before,
         lag(balance_after) OVER (PARTITION BY account_id ORDER BY transaction_at, transaction_id) AS expected_balance_before
  FROM cur WHERE status = 'SUCCESS' AND transaction_at IS NOT NULL
)
SELECT account_id, transaction_id, transaction_at, expected_balance_before, balance_before,
       CAST(balance_before - expected_balance_before AS DECIMAL(16,2)) AS gap
FROM t WHERE expected_balance_before IS NOT NULL AND balance_before IS NOT NULL AND balance_before <> expected_balance_before
