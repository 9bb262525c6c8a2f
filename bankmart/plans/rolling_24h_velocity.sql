-- Successful transactions whose customer's trailing 24 hours exceed 15 transactions or one billion (DuckDB).
WITH cur AS (SELECT * FROM txn_feed QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC) = 1
), t AS (
  SELECT customer_id, transaction_id, transaction_at, amount FROM cur
  WHERE status = 'SUCCESS' AND transaction_at IS NOT NULL AND customer_id IS NOT NULL
), w AS (
  SELECT *, count(*) OVER win AS window_count, CAST(coalesce(sum(amount) OVER win, 0) AS DECIMAL(38,2)) AS window_value
  FROM t WINDOW win AS (PARTITION BY customer_id ORDER BY transaction_at RANGE BETWEEN INTERVAL '86399999999 microseconds' PRECEDING AND CURRENT ROW)
)
SELECT customer_id, transaction_id, transaction_at, window_count, window_value FROM w
WHERE window_count > 15 OR window_value > 1000000000.00
