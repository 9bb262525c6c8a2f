-- Natural keys found in two or more rows per source, with the number of distinct whole rows (DuckDB).
SELECT 'txn_feed' AS table_name, CAST(transaction_id AS VARCHAR) AS key_value, count(*) AS row_count, count(DISTINCT t) AS version_count
FROM txn_feed t WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
UNION ALL
SELECT 'account_holders', CAST(customer_id AS VARCHAR), count(*), count(DISTINCT t) FROM account_holders t WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'deposit_accounts', CAST(account_id AS VARCHAR), count(*), count(DISTINCT t) FROM deposit_accounts t WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1
UNION ALL
SELECT 'branch_offices', CAST(branch_id AS VARCHAR), count(*), count(DISTINCT t) FROM branch_offices t WHERE branch_id IS NOT NULL GROUP BY branch_id HAVING count(*) > 1
UNION ALL
SELECT 'service_channels', CAST(channel_id AS VARCHAR), count(*), count(DISTINCT t) FROM service_channels t WHERE channel_id IS NOT NULL GROUP BY channel_id HAVING count(*) > 1
UNION ALL
SELECT 'fraud_flags', CAST(transaction_id AS VARCHAR), count(*), count(DISTINCT t) FROM fraud_flags t WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
