-- Monthly successful count and value per type with its exact share of the month (DuckDB).
WITH cur AS (SELECT * FROM txn_feed QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC) = 1
), g AS (
  SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month, transaction_type,
         count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(38,2)) AS total_value
  FROM cur WHERE status = 'SUCCESS' AND transaction_date IS NOT NULL GROUP BY 1, 2, 3
), m AS (SELECT *, sum(txn_count) OVER (PARTITION BY year, month) AS tot FROM g)
SELECT year, month, transaction_type, txn_count, total_value,
       CAST(CAST((txn_count * 20000 + tot) // (2 * tot) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS count_share_pct
FROM m
