-- Per customer and month: activity, accounts and channels used (DuckDB).
WITH cur AS (SELECT * FROM txn_feed QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC) = 1)
SELECT customer_id, CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
       count(*) AS txn_count, count(*) FILTER (WHERE status = 'SUCCESS') AS success_count,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'SUCCESS'), 0) AS DECIMAL(38,2)) AS success_value,
       count(*) FILTER (WHERE status = 'FAILED') AS failed_count,
       count(DISTINCT account_id) AS distinct_accounts, count(DISTINCT channel_id) AS distinct_channels
FROM cur WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2, 3
