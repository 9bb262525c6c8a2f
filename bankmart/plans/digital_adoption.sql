-- New and cumulative digital adopters per month (DuckDB).
WITH cur AS (SELECT * FROM txn_feed QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC) = 1
), ch AS (SELECT DISTINCT * FROM service_channels WHERE channel_id IS NOT NULL), firsts AS (
  SELECT t.customer_id, min(t.transaction_date) AS d FROM cur t JOIN ch c ON t.channel_id = c.channel_id
  WHERE t.status = 'SUCCESS' AND t.customer_id IS NOT NULL AND t.transaction_date IS NOT NULL AND c.is_digital GROUP BY 1
), m AS (SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS new_adopters FROM firsts GROUP BY 1, 2)
SELECT year, month, new_adopters, CAST(sum(new_adopters) OVER (ORDER BY year, month) AS BIGINT) AS cumulative_adopters FROM m
