-- Customers with more than five failed current transactions (DuckDB).
WITH cur AS (
  SELECT * FROM txn_feed QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC) = 1
), cust AS (
  SELECT * FROM account_holders WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_code NULLS LAST, full_name NULLS LAST, gender NULLS LAST,
    birth_date NULLS LAST, email NULLS LAST, phone NULLS LAST, segment NULLS LAST, job_segment NULLS LAST, city NULLS LAST,
    province NULLS LAST, registration_date NULLS LAST, branch_id NULLS LAST, is_active NULLS LAST, credit_score NULLS LAST,
    estimated_salary NULLS LAST) = 1
)
SELECT c.customer_id, c.full_name, count(*) AS failed_count, CAST(sum(t.amount) AS DECIMAL(38,2)) AS failed_value
FROM cur t JOIN cust c ON t.customer_id = c.customer_id
WHERE t.status = 'FAILED'
GROUP BY 1, 2 HAVING count(*) > 5
