-- Successful count and value per year, quarter and channel with the digital flag (DuckDB).
WITH cur AS (
  SELECT * FROM txn_feed QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC) = 1
), ch AS (SELECT DISTINCT * FROM service_channels WHERE channel_id IS NOT NULL)
SELECT CAST(year(t.transaction_date) AS INTEGER) AS year, CAST(quarter(t.transaction_date) AS INTEGER) AS quarter,
       c.channel_name, bool_or(c.is_digital) AS is_digital, count(*) AS txn_count, CAST(sum(t.amount) AS DECIMAL(38,2)) AS total_value
FROM cur t JOIN ch c ON t.channel_id = c.channel_id
WHERE t.status = 'SUCCESS' AND t.transaction_date IS NOT NULL
GROUP BY 1, 2, 3
