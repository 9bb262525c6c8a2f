-- The raw transaction file cleaned: first row per id in file order, per-row coercion (DuckDB).
WITH r AS (
  SELECT *, row_number() OVER () AS pos FROM txn_raw_feed
), f AS (
  SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY TransactionID ORDER BY pos) = 1
), clean AS (
  SELECT TransactionID AS transaction_id, AccountID AS account_id,
    CASE WHEN regexp_full_match(trim(TransactionAmount), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(trim(TransactionAmount) AS DECIMAL(18,2)) END AS transaction_amount,
    coalesce(try_strptime(trim(TransactionDate), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(TransactionDate), '%Y-%m-%dT%H:%M:%S'),
             try_strptime(trim(TransactionDate), '%d/%m/%Y %H:%M')) AS transaction_date,
    TransactionType AS transaction_type, Location AS location, DeviceID AS device_id, IPAddress AS ip_address,
    MerchantID AS merchant_id, Channel AS channel,
    CASE WHEN regexp_full_match(trim(CustomerAge), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(split_part(trim(CustomerAge), '.', 1) AS SMALLINT) END AS customer_age,
    CustomerOccupation AS customer_occupation,
    CASE WHEN regexp_full_match(trim(TransactionDuration), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(split_part(trim(TransactionDuration), '.', 1) AS INTEGER) END AS transaction_duration,
    CASE WHEN regexp_full_match(trim(LoginAttempts), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(split_part(trim(LoginAttempts), '.', 1) AS SMALLINT) END AS login_attempts,
    CASE WHEN regexp_full_match(trim(AccountBalance), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(trim(AccountBalance) AS DECIMAL(18,2)) END AS account_balance,
    coalesce(try_strptime(trim(PreviousTransactionDate), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(PreviousTransactionDate), '%Y-%m-%dT%H:%M:%S'),
             try_strptime(trim(PreviousTransactionDate), '%d/%m/%Y %H:%M')) AS previous_transaction_date
  FROM f WHERE TransactionID IS NOT NULL
)
SELECT * FROM clean
