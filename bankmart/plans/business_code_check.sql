-- Codes that differ from the house format of their numeric id (DuckDB).
SELECT DISTINCT 'txn_feed' AS table_name, CAST(transaction_id AS VARCHAR) AS key_value, transaction_code AS code_value, printf('TRX%010d', transaction_id) AS expected_code
FROM txn_feed WHERE transaction_id IS NOT NULL AND transaction_code IS DISTINCT FROM printf('TRX%010d', transaction_id)
UNION ALL
SELECT DISTINCT 'account_holders', CAST(customer_id AS VARCHAR), customer_code, printf('CST%06d', customer_id)
FROM account_holders WHERE customer_id IS NOT NULL AND customer_code IS DISTINCT FROM printf('CST%06d', customer_id)
UNION ALL
SELECT DISTINCT 'deposit_accounts', CAST(account_id AS VARCHAR), account_no, printf('000%08d', account_id)
FROM deposit_accounts WHERE account_id IS NOT NULL AND account_no IS DISTINCT FROM printf('000%08d', account_id)
