-- Rows, NULLs, distinct non-NULL values and blank strings for every column of the nine sources (DuckDB).
WITH s_txn_feed AS (SELECT COLUMNS(*)::VARCHAR FROM txn_feed),
u_txn_feed AS (FROM s_txn_feed UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
s_account_holders AS (SELECT COLUMNS(*)::VARCHAR FROM account_holders),
u_account_holders AS (FROM s_account_holders UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
s_deposit_accounts AS (SELECT COLUMNS(*)::VARCHAR FROM deposit_accounts),
u_deposit_accounts AS (FROM s_deposit_accounts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
s_branch_offices AS (SELECT COLUMNS(*)::VARCHAR FROM branch_offices),
u_branch_offices AS (FROM s_branch_offices UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
s_service_channels AS (SELECT COLUMNS(*)::VARCHAR FROM service_channels),
u_service_channels AS (FROM s_service_channels UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
s_public_holidays AS (SELECT COLUMNS(*)::VARCHAR FROM public_holidays),
u_public_holidays AS (FROM s_public_holidays UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
s_fraud_flags AS (SELECT COLUMNS(*)::VARCHAR FROM fraud_flags),
u_fraud_flags AS (FROM s_fraud_flags UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
s_churn_records AS (SELECT COLUMNS(*)::VARCHAR FROM churn_records),
u_churn_records AS (FROM s_churn_records UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
s_txn_raw_feed AS (SELECT COLUMNS(*)::VARCHAR FROM txn_raw_feed),
u_txn_raw_feed AS (FROM s_txn_raw_feed UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
SELECT 'txn_feed' AS table_name, u.column_name, count(*) AS row_count, count(*) FILTER (WHERE u.value IS NULL) AS null_count,
       count(DISTINCT u.value) AS distinct_count,
       count(*) FILTER (WHERE c.is_text AND u.value IS NOT NULL AND regexp_full_match(u.value, '\s*')) AS empty_count
FROM u_txn_feed u JOIN (SELECT column_name, data_type = 'VARCHAR' AS is_text FROM duckdb_columns() WHERE table_name = 'txn_feed') c USING (column_name)
GROUP BY u.column_name
UNION ALL
SELECT 'account_holders' AS table_name, u.column_name, count(*) AS row_count, count(*) FILTER (WHERE u.value IS NULL) AS null_count,
       count(DISTINCT u.value) AS distinct_count,
       count(*) FILTER (WHERE c.is_text AND u.value IS NOT NULL AND regexp_full_match(u.value, '\s*')) AS empty_count
FROM u_account_holders u JOIN (SELECT column_name, data_type = 'VARCHAR' AS is_text FROM duckdb_columns() WHERE table_name = 'account_holders') c USING (column_name)
GROUP BY u.column_name
UNION ALL
SELECT 'deposit_accounts' AS table_name, u.column_name, count(*) AS row_count, count(*) FILTER (WHERE u.value IS NULL) AS null_count,
       count(DISTINCT u.value) AS distinct_count,
       count(*) FILTER (WHERE c.is_text AND u.value IS NOT NULL AND regexp_full_match(u.value, '\s*')) AS empty_count
FROM u_deposit_accounts u JOIN (SELECT column_name, data_type = 'VARCHAR' AS is_text FROM duckdb_columns() WHERE table_name = 'deposit_accounts') c USING (column_name)
GROUP BY u.column_name
UNION ALL
SELECT 'branch_offices' AS table_name, u.column_name, count(*) AS row_count, count(*) FILTER (WHERE u.value IS NULL) AS null_count,
       count(DISTINCT u.value) AS distinct_count,
       count(*) FILTER (WHERE c.is_text AND u.value IS NOT NULL AND regexp_full_match(u.value, '\s*')) AS empty_count
FROM u_branch_offices u JOIN (SELECT column_name, data_type = 'VARCHAR' AS is_text FROM duckdb_columns() WHERE table_name = 'branch_offices') c USING (column_name)
GROUP BY u.column_name
UNION ALL
SELECT 'service_channels' AS table_name, u.column_name, count(*) AS row_count, count(*) FILTER (WHERE u.value IS NULL) AS null_count,
       count(DISTINCT u.value) AS distinct_count,
       count(*) FILTER (WHERE c.is_text AND u.value IS NOT NULL AND regexp_full_match(u.value, '\s*')) AS empty_count
FROM u_service_channels u JOIN (SELECT column_name, data_type = 'VARCHAR' AS is_text FROM duckdb_columns() WHERE table_name = 'service_channels') c USING (column_name)
GROUP BY u.column_name
UNION ALL
SELECT 'public_holidays' AS table_name, u.column_name, count(*) AS row_count, count(*) FILTER (WHERE u.value IS NULL) AS null_count,
       count(DISTINCT u.value) AS distinct_count,
       count(*) FILTER (WHERE c.is_text AND u.value IS NOT NULL AND regexp_full_match(u.value, '\s*')) AS empty_count
FROM u_public_holidays u JOIN (SELECT column_name, data_type = 'VARCHAR' AS is_text FROM duckdb_columns() WHERE table_name = 'public_holidays') c USING (column_name)
GROUP BY u.column_name
UNION ALL
SELECT 'fraud_flags' AS table_name, u.column_name, count(*) AS row_count, count(*) FILTER (WHERE u.value IS NULL) AS null_count,
       count(DISTINCT u.value) AS distinct_count,
       count(*) FILTER (WHERE c.is_text AND u.value IS NOT NULL AND regexp_full_match(u.value, '\s*')) AS empty_count
FROM u_fraud_flags u JOIN (SELECT column_name, data_type = 'VARCHAR' AS is_text FROM duckdb_columns() WHERE table_name = 'fraud_flags') c USING (column_name)
GROUP BY u.column_name
UNION ALL
SELECT 'churn_records' AS table_name, u.column_name, count(*) AS row_count, count(*) FILTER (WHERE u.value IS NULL) AS null_count,
       count(DISTINCT u.value) AS distinct_count,
       count(*) FILTER (WHERE c.is_text AND u.value IS NOT NULL AND regexp_full_match(u.value, '\s*')) AS empty_count
FROM u_churn_records u JOIN (SELECT column_name, data_type = 'VARCHAR' AS is_text FROM duckdb_columns() WHERE table_name = 'churn_records') c USING (column_name)
GROUP BY u.column_name
UNION ALL
SELECT 'txn_raw_feed' AS table_name, u.column_name, count(*) AS row_count, count(*) FILTER (WHERE u.value IS NULL) AS null_count,
       count(DISTINCT u.value) AS distinct_count,
       count(*) FILTER (WHERE c.is_text AND u.value IS NOT NULL AND regexp_full_match(u.value, '\s*')) AS empty_count
FROM u_txn_raw_feed u JOIN (SELECT column_name, data_type = 'VARCHAR' AS is_text FROM duckdb_columns() WHERE table_name = 'txn_raw_feed') c USING (column_name)
GROUP BY u.column_name
