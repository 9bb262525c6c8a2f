-- Digital share of successful transactions per quarter, exact percentage (DuckDB).
WITH cur AS (
  SELECT * FROM txn_feed QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC) = 1
), ch AS (SELECT DISTINCT * FROM service_channels WHERE channel_id IS NOT NULL), g AS (
  SELECT CAST(year(t.transaction_date) AS INTEGER) AS year, CAST(quarter(t.transaction_date) AS INTEGER) AS quarter,
         count(*) AS txn_count, count(*) FILTER (WHERE c.is_digital) AS digital_count
  FROM cur t JOIN ch c ON t.channel_id = c.channel_id
  WHERE t.status = 'SUCCESS' AND t.transaction_date IS NOT NULL GROUP BY 1, 2
)
SELECT year, quarter, txn_count, digital_count,
       CAST(CAST((digital_count * 20000 + txn_count) // (2 * txn_count) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS digital_pct
FROM g
