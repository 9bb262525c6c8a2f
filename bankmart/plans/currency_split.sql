-- Successful count and unconverted value per year and account currency (DuckDB).
WITH cur AS (SELECT * FROM txn_feed QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC) = 1
), acc AS (SELECT DISTINCT * FROM deposit_accounts)
SELECT CAST(year(t.transaction_date) AS INTEGER) AS year, a.currency, count(*) AS txn_count, CAST(sum(t.amount) AS DECIMAL(38,2)) AS total_value
FROM cur t LEFT JOIN acc a ON t.account_id = a.account_id
WHERE t.status = 'SUCCESS' AND t.transaction_date IS NOT NULL GROUP BY 1, 2
