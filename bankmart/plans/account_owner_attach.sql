-- Each current transaction with its account owner and a flag when the delivered customer differs (DuckDB).
WITH cur AS (SELECT * FROM txn_feed QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC) = 1), acc AS (SELECT DISTINCT * FROM deposit_accounts)
SELECT t.transaction_id, t.account_id, a.customer_id AS owner_customer_id, a.branch_id AS owner_branch_id,
       CASE WHEN a.account_id IS NULL THEN NULL ELSE t.customer_id IS DISTINCT FROM a.customer_id END AS owner_mismatch
FROM cur t LEFT JOIN acc a ON t.account_id = a.account_id
