-- Highest-value branch name per region, ties kept, NULL totals ranking first (DuckDB).
WITH cur AS (
  SELECT * FROM txn_feed QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC) = 1
), br AS (SELECT DISTINCT * FROM branch_offices), g AS (
  SELECT b.region, b.branch_name, count(*) AS txn_count, CAST(sum(t.amount) AS DECIMAL(38,2)) AS total_value
  FROM cur t JOIN br b ON t.branch_id = b.branch_id WHERE t.status = 'SUCCESS' GROUP BY 1, 2
)
SELECT region, branch_name, txn_count, total_value FROM g
QUALIFY rank() OVER (PARTITION BY region ORDER BY total_value DESC NULLS FIRST) = 1
