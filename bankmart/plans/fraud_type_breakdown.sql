-- Count, value and exact mean score (4 places) of confirmed fraud per type (DuckDB).
WITH cur AS (SELECT * FROM txn_feed QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC) = 1
), lab AS (
  SELECT transaction_id, min(fraud_type) FILTER (WHERE is_fraud) AS fraud_type, max(fraud_score) FILTER (WHERE is_fraud) AS s
  FROM fraud_flags GROUP BY 1 HAVING bool_or(is_fraud)
), g AS (
  SELECT l.fraud_type, count(*) AS txn_count, CAST(sum(t.amount) AS DECIMAL(38,2)) AS total_value,
         CAST(sum(l.s) * 10000 AS HUGEINT) AS n, count(l.s) * 10000 AS d
  FROM cur t JOIN lab l ON t.transaction_id = l.transaction_id GROUP BY 1
)
SELECT fraud_type, txn_count, total_value,
       CAST(CASE WHEN d = 0 THEN NULL ELSE CAST((n * 20000 + d) // (2 * d) AS DECIMAL(38,0)) * 0.0001 END AS DECIMAL(38,4)) AS avg_score
FROM g
