-- Totals of the trend, segment and channel reports next to the successful transactions they cover (DuckDB).
WITH cur AS (
  SELECT * FROM txn_feed QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC) = 1
), ok AS (SELECT * FROM cur WHERE status = 'SUCCESS'
), cust AS (SELECT DISTINCT customer_id FROM account_holders WHERE customer_id IS NOT NULL
), ch AS (SELECT DISTINCT channel_id FROM service_channels WHERE channel_id IS NOT NULL
), dated AS (SELECT * FROM ok WHERE transaction_date IS NOT NULL)
SELECT 'successful' AS report_name, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(38,2)) AS total_value FROM ok
UNION ALL SELECT 'dated', count(*), CAST(sum(amount) AS DECIMAL(38,2)) FROM ok WHERE transaction_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
UNION ALL SELECT 'daily', count(*), CAST(sum(amount) AS DECIMAL(38,2)) FROM dated
UNION ALL SELECT 'monthly', count(*), CAST(sum(amount) AS DECIMAL(38,2)) FROM dated
UNION ALL SELECT 'weekly', count(*), CAST(sum(amount) AS DECIMAL(38,2)) FROM dated
UNION ALL SELECT 'yearly', count(*), CAST(sum(amount) AS DECIMAL(38,2)) FROM dated
UNION ALL SELECT 'segment', count(*), CAST(sum(amount) AS DECIMAL(38,2)) FROM ok WHERE customer_id IN (SELECT customer_id FROM cust)
UNION ALL SELECT 'channel', count(*), CAST(sum(amount) AS DECIMAL(38,2)) FROM dated WHERE channel_id IN (SELECT channel_id FROM ch)
