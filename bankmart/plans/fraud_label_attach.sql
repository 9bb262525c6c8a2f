-- Fraud flag, smallest type and highest score of confirmed labels per current transaction (DuckDB).
WITH cur AS (SELECT * FROM txn_feed QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC) = 1
), lab AS (
  SELECT transaction_id, bool_or(is_fraud) AS f, min(fraud_type) FILTER (WHERE is_fraud) AS t, max(fraud_score) FILTER (WHERE is_fraud) AS s
  FROM fraud_flags GROUP BY 1
)
SELECT c.transaction_id, coalesce(l.f, false) AS is_fraud, l.t AS fraud_type, l.s AS max_fraud_score
FROM cur c LEFT JOIN lab l ON c.transaction_id = l.transaction_id
