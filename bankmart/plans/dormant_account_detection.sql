-- Active accounts idle for 180 days before 2026-01-01 (DuckDB).
WITH cur AS (SELECT * FROM txn_feed QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC) = 1
), acc AS (SELECT DISTINCT * FROM deposit_accounts), last AS (
  SELECT account_id, max(transaction_date) AS last_success_date FROM cur WHERE status = 'SUCCESS' GROUP BY 1
)
SELECT a.account_id, a.customer_id, a.account_type, l.last_success_date,
       CAST(date_diff('day', l.last_success_date, DATE '2026-01-01') AS INTEGER) AS idle_for_days
FROM acc a LEFT JOIN last l ON a.account_id = l.account_id
WHERE a.status = 'ACTIVE' AND (l.last_success_date IS NULL OR l.last_success_date < DATE '2026-01-01' - INTERVAL 180 DAY)
