-- Daily count and value of successful current transactions with exact day-on-day growth (DuckDB).
WITH cur AS (
  SELECT * FROM txn_feed QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC) = 1
), m AS (
  SELECT transaction_date AS full_date, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(38,2)) AS total_value
  FROM cur WHERE status = 'SUCCESS' AND transaction_date IS NOT NULL GROUP BY 1
), g AS (
  SELECT *, lag(total_value) OVER (ORDER BY full_date) AS previous_value FROM m
), c AS (
  SELECT *, CAST((total_value - previous_value) * 10000 AS HUGEINT) AS n, CAST(previous_value * 100 AS HUGEINT) AS d FROM g
)
SELECT full_date, txn_count, total_value, previous_value,
       CAST(CASE WHEN d IS NULL OR d = 0 THEN NULL
            ELSE CAST((CASE WHEN (n < 0) <> (d < 0) THEN -1 ELSE 1 END) * ((abs(n) * 200 + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * 0.01
       END AS DECIMAL(38,2)) AS growth_pct
FROM c
