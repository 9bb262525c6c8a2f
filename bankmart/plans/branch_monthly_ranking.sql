-- Monthly successful value per branch with its rank inside the region (DuckDB).
WITH cur AS (SELECT * FROM txn_feed QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC) = 1
), br AS (SELECT DISTINCT * FROM branch_offices), g AS (
  SELECT b.region, b.branch_id, b.branch_name, CAST(year(t.transaction_date) AS INTEGER) AS year, CAST(month(t.transaction_date) AS INTEGER) AS month,
         count(*) AS txn_count, CAST(sum(t.amount) AS DECIMAL(38,2)) AS total_value
  FROM cur t JOIN br b ON t.branch_id = b.branch_id
  WHERE t.status = 'SUCCESS' AND t.transaction_date IS NOT NULL GROUP BY 1, 2, 3, 4, 5
)
SELECT *, CAST(rank() OVER (PARTITION BY region, year, month ORDER BY total_value DESC NULLS FIRST) AS INTEGER) AS region_rank FROM g
