-- Successful volume by ISO weekday and hour (DuckDB).
WITH cur AS (SELECT * FROM txn_feed QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC) = 1)
SELECT CAST(isodow(transaction_at) AS INTEGER) AS day_of_week, CAST(hour(transaction_at) AS INTEGER) AS hour,
       count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(38,2)) AS total_value
FROM cur WHERE status = 'SUCCESS' AND transaction_at IS NOT NULL GROUP BY 1, 2
