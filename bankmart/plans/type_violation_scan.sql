-- Values longer than their declared length or not a valid yyyy-MM-dd date (DuckDB).
WITH v AS (
  SELECT 'txn_feed' AS table_name, 'transaction_code' AS column_name, 'too_long' AS violation, count(*) FILTER (WHERE length(transaction_code) > 50) AS row_count FROM txn_feed
  UNION ALL SELECT 'txn_feed', 'transaction_type', 'too_long', count(*) FILTER (WHERE length(transaction_type) > 50) FROM txn_feed
  UNION ALL SELECT 'txn_feed', 'status', 'too_long', count(*) FILTER (WHERE length(status) > 20) FROM txn_feed
  UNION ALL SELECT 'txn_feed', 'reference_no', 'too_long', count(*) FILTER (WHERE length(reference_no) > 50) FROM txn_feed
  UNION ALL SELECT 'account_holders', 'customer_code', 'too_long', count(*) FILTER (WHERE length(customer_code) > 20) FROM account_holders
  UNION ALL SELECT 'account_holders', 'full_name', 'too_long', count(*) FILTER (WHERE length(full_name) > 150) FROM account_holders
  UNION ALL SELECT 'account_holders', 'gender', 'too_long', count(*) FILTER (WHERE length(gender) > 5) FROM account_holders
  UNION ALL SELECT 'account_holders', 'birth_date', 'too_long', count(*) FILTER (WHERE length(birth_date) > 20) FROM account_holders
  UNION ALL SELECT 'account_holders', 'email', 'too_long', count(*) FILTER (WHERE length(email) > 150) FROM account_holders
  UNION ALL SELECT 'account_holders', 'phone', 'too_long', count(*) FILTER (WHERE length(phone) > 20) FROM account_holders
  UNION ALL SELECT 'account_holders', 'segment', 'too_long', count(*) FILTER (WHERE length(segment) > 20) FROM account_holders
  UNION ALL SELECT 'account_holders', 'job_segment', 'too_long', count(*) FILTER (WHERE length(job_segment) > 100) FROM account_holders
  UNION ALL SELECT 'account_holders', 'city', 'too_long', count(*) FILTER (WHERE length(city) > 100) FROM account_holders
  UNION ALL SELECT 'account_holders', 'province', 'too_long', count(*) FILTER (WHERE length(province) > 100) FROM account_holders
  UNION ALL SELECT 'account_holders', 'registration_date', 'too_long', count(*) FILTER (WHERE length(registration_date) > 20) FROM account_holders
  UNION ALL SELECT 'account_holders', 'is_active', 'too_long', count(*) FILTER (WHERE length(is_active) > 10) FROM account_holders
  UNION ALL SELECT 'account_holders', 'birth_date', 'bad_date', count(*) FILTER (WHERE birth_date IS NOT NULL AND (NOT regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(birth_date, '%Y-%m-%d') IS NULL)) FROM account_holders
  UNION ALL SELECT 'account_holders', 'registration_date', 'bad_date', count(*) FILTER (WHERE registration_date IS NOT NULL AND (NOT regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(registration_date, '%Y-%m-%d') IS NULL)) FROM account_holders
)
SELECT * FROM v WHERE row_count > 0
