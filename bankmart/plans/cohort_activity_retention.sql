-- Monthly active customers per registration-month cohort with the exact active share (DuckDB).
WITH cur AS (SELECT * FROM txn_feed QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC) = 1
), cust AS (SELECT customer_id, substr(registration_date, 1, 7) AS cohort_month FROM (SELECT * FROM account_holders WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_code NULLS LAST, full_name NULLS LAST, gender NULLS LAST,
    birth_date NULLS LAST, email NULLS LAST, phone NULLS LAST, segment NULLS LAST, job_segment NULLS LAST, city NULLS LAST,
    province NULLS LAST, registration_date NULLS LAST, branch_id NULLS LAST, is_active NULLS LAST, credit_score NULLS LAST,
    estimated_salary NULLS LAST) = 1) WHERE registration_date IS NOT NULL
), size AS (SELECT cohort_month, count(*) AS cohort_size FROM cust GROUP BY 1
), act AS (
  SELECT DISTINCT customer_id, strftime(transaction_date, '%Y-%m') AS activity_month FROM cur
  WHERE status = 'SUCCESS' AND transaction_date IS NOT NULL AND customer_id IS NOT NULL
), g AS (
  SELECT c.cohort_month, a.activity_month, count(*) AS active_customers FROM act a JOIN cust c USING (customer_id) GROUP BY 1, 2
)
SELECT g.cohort_month, g.activity_month, s.cohort_size, g.active_customers,
       CAST(CAST((g.active_customers * 20000 + s.cohort_size) // (2 * s.cohort_size) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS active_pct
FROM g JOIN size s USING (cohort_month)
