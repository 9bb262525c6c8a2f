-- Confirmed frauds caught by the repeated-failure and velocity rules (DuckDB).
WITH cur AS (SELECT * FROM txn_feed QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC) = 1
), cust AS (SELECT * FROM account_holders WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_code NULLS LAST, full_name NULLS LAST, gender NULLS LAST,
    birth_date NULLS LAST, email NULLS LAST, phone NULLS LAST, segment NULLS LAST, job_segment NULLS LAST, city NULLS LAST,
    province NULLS LAST, registration_date NULLS LAST, branch_id NULLS LAST, is_active NULLS LAST, credit_score NULLS LAST,
    estimated_salary NULLS LAST) = 1
), fraud AS (
  SELECT t.* FROM cur t JOIN (SELECT transaction_id FROM fraud_flags GROUP BY 1 HAVING bool_or(is_fraud)) l USING (transaction_id)
), rf AS (
  SELECT c.customer_id FROM cur t JOIN cust c ON t.customer_id = c.customer_id WHERE t.status = 'FAILED' GROUP BY 1 HAVING count(*) > 5
), va AS (
  SELECT t.transaction_date, c.customer_id FROM cur t JOIN cust c ON t.customer_id = c.customer_id
  WHERE t.status = 'SUCCESS' AND t.transaction_date IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 15 OR sum(t.amount) > 1000000000.00
), r AS (
  SELECT 'repeated_failures' AS rule_name, (SELECT count(*) FROM rf) AS alert_count, (SELECT count(*) FROM fraud) AS fraud_total,
         (SELECT count(*) FROM fraud WHERE customer_id IN (SELECT customer_id FROM rf)) AS fraud_caught
  UNION ALL
  SELECT 'velocity_alerts', (SELECT count(*) FROM va), (SELECT count(*) FROM fraud),
         (SELECT count(*) FROM fraud f WHERE EXISTS (SELECT 1 FROM va WHERE va.transaction_date = f.transaction_date AND va.customer_id = f.customer_id))
)
SELECT rule_name, alert_count, fraud_total, fraud_caught,
       CAST(CASE WHEN fraud_total = 0 THEN NULL ELSE CAST((fraud_caught * 20000 + fraud_total) // (2 * fraud_total) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(38,2)) AS recall_pct
FROM r
