-- One wide row per customer: accounts, successful and failed activity, last activity and fraud count (DuckDB).
WITH cur AS (SELECT * FROM txn_feed QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC) = 1
), cust AS (SELECT * FROM account_holders WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_code NULLS LAST, full_name NULLS LAST, gender NULLS LAST,
    birth_date NULLS LAST, email NULLS LAST, phone NULLS LAST, segment NULLS LAST, job_segment NULLS LAST, city NULLS LAST,
    province NULLS LAST, registration_date NULLS LAST, branch_id NULLS LAST, is_active NULLS LAST, credit_score NULLS LAST,
    estimated_salary NULLS LAST) = 1
), lab AS (
  SELECT transaction_id, bool_or(is_fraud) AS is_fraud FROM fraud_flags GROUP BY 1
), acc AS (
  SELECT customer_id, count(DISTINCT account_id) AS account_count FROM deposit_accounts GROUP BY 1
), act AS (
  SELECT t.customer_id,
         count(*) FILTER (WHERE t.status = 'SUCCESS') AS success_count,
         sum(t.amount) FILTER (WHERE t.status = 'SUCCESS') AS success_value,
         count(*) FILTER (WHERE t.status = 'FAILED') AS failed_count,
         max(t.transaction_at) AS last_transaction_at,
         count(*) FILTER (WHERE l.is_fraud) AS fraud_count
  FROM cur t LEFT JOIN lab l ON t.transaction_id = l.transaction_id GROUP BY 1
)
SELECT c.customer_id, c.full_name, c.segment, coalesce(a.account_count, 0) AS account_count,
       coalesce(x.success_count, 0) AS success_count, CAST(coalesce(x.success_value, 0) AS DECIMAL(38,2)) AS success_value,
       coalesce(x.failed_count, 0) AS failed_count, x.last_transaction_at, coalesce(x.fraud_count, 0) AS fraud_count
FROM cust c LEFT JOIN acc a ON a.customer_id = c.customer_id LEFT JOIN act x ON x.customer_id = c.customer_id
