-- Every raw value of the coded text columns with its frequency and upper-cased, trimmed form (DuckDB).
WITH cells AS (
  SELECT 'txn_feed.status' AS column_name, status AS value FROM txn_feed
  UNION ALL SELECT 'txn_feed.transaction_type', transaction_type FROM txn_feed
  UNION ALL SELECT 'account_holders.gender', gender FROM account_holders
  UNION ALL SELECT 'account_holders.segment', segment FROM account_holders
  UNION ALL SELECT 'account_holders.is_active', is_active FROM account_holders
  UNION ALL SELECT 'deposit_accounts.account_type', account_type FROM deposit_accounts
  UNION ALL SELECT 'deposit_accounts.status', status FROM deposit_accounts
  UNION ALL SELECT 'deposit_accounts.currency', currency FROM deposit_accounts
  UNION ALL SELECT 'churn_records.Geography', Geography FROM churn_records
  UNION ALL SELECT 'churn_records.Gender', Gender FROM churn_records
  UNION ALL SELECT 'txn_raw_feed.TransactionType', TransactionType FROM txn_raw_feed
  UNION ALL SELECT 'txn_raw_feed.Channel', Channel FROM txn_raw_feed
)
SELECT column_name, value, count(*) AS row_count, upper(regexp_replace(value, '^\s+|\s+$', '', 'g')) AS normalized
FROM cells GROUP BY 1, 2
