-- The three highest-value accounts per branch and month, ties kept (DuckDB).
WITH cur AS (SELECT * FROM txn_feed QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC) = 1
), g AS (
  SELECT branch_id, CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month, account_id,
         count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(38,2)) AS total_value
  FROM cur WHERE status = 'SUCCESS' AND branch_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT * FROM (SELECT *, CAST(rank() OVER (PARTITION BY branch_id, year, month ORDER BY total_value DESC NULLS FIRST) AS INTEGER) AS rank FROM g) WHERE rank <= 3
