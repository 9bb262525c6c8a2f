-- Non-NULL foreign ids without a parent row, per referencing column (DuckDB).
SELECT 'txn_feed.account_id' AS child_column, CAST(account_id AS VARCHAR) AS key_value, count(*) AS row_count FROM txn_feed
WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM deposit_accounts WHERE account_id IS NOT NULL) GROUP BY account_id
UNION ALL SELECT 'txn_feed.customer_id', CAST(customer_id AS VARCHAR), count(*) FROM txn_feed
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM account_holders WHERE customer_id IS NOT NULL) GROUP BY customer_id
UNION ALL SELECT 'txn_feed.branch_id', CAST(branch_id AS VARCHAR), count(*) FROM txn_feed
WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM branch_offices WHERE branch_id IS NOT NULL) GROUP BY branch_id
UNION ALL SELECT 'txn_feed.channel_id', CAST(channel_id AS VARCHAR), count(*) FROM txn_feed
WHERE channel_id IS NOT NULL AND channel_id NOT IN (SELECT channel_id FROM service_channels WHERE channel_id IS NOT NULL) GROUP BY channel_id
UNION ALL SELECT 'deposit_accounts.customer_id', CAST(customer_id AS VARCHAR), count(*) FROM deposit_accounts
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM account_holders WHERE customer_id IS NOT NULL) GROUP BY customer_id
UNION ALL SELECT 'deposit_accounts.branch_id', CAST(branch_id AS VARCHAR), count(*) FROM deposit_accounts
WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM branch_offices WHERE branch_id IS NOT NULL) GROUP BY branch_id
UNION ALL SELECT 'account_holders.branch_id', CAST(branch_id AS VARCHAR), count(*) FROM account_holders
WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM branch_offices WHERE branch_id IS NOT NULL) GROUP BY branch_id
UNION ALL SELECT 'fraud_flags.transaction_id', CAST(transaction_id AS VARCHAR), count(*) FROM fraud_flags
WHERE transaction_id IS NOT NULL AND transaction_id NOT IN (SELECT transaction_id FROM txn_feed) GROUP BY transaction_id
