-- Confirmed fraud rate of successful transactions per year and channel (DuckDB).
WITH cur AS (SELECT * FROM txn_feed QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC) = 1
), ch AS (SELECT DISTINCT * FROM service_channels WHERE channel_id IS NOT NULL
), lab AS (SELECT transaction_id, bool_or(is_fraud) AS f FROM fraud_flags GROUP BY 1
), g AS (
  SELECT CAST(year(t.transaction_date) AS INTEGER) AS year, c.channel_name, count(*) AS txn_count,
         count(*) FILTER (WHERE l.f) AS fraud_count, CAST(coalesce(sum(t.amount) FILTER (WHERE l.f), 0) AS DECIMAL(38,2)) AS fraud_value
  FROM cur t JOIN ch c ON t.channel_id = c.channel_id LEFT JOIN lab l ON t.transaction_id = l.transaction_id
  WHERE t.status = 'SUCCESS' AND t.transaction_date IS NOT NULL GROUP BY 1, 2
)
SELECT *, CAST(CAST((fraud_count * 20000 + txn_count) // (2 * txn_count) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS fraud_rate_pct FROM g
