-- Customers per credit and salary band with the exact mean credit score (DuckDB).
WITH cust AS (SELECT * FROM account_holders WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_code NULLS LAST, full_name NULLS LAST, gender NULLS LAST,
    birth_date NULLS LAST, email NULLS LAST, phone NULLS LAST, segment NULLS LAST, job_segment NULLS LAST, city NULLS LAST,
    province NULLS LAST, registration_date NULLS LAST, branch_id NULLS LAST, is_active NULLS LAST, credit_score NULLS LAST,
    estimated_salary NULLS LAST) = 1), g AS (
  SELECT CASE WHEN credit_score < 580 THEN 'Poor' WHEN credit_score < 670 THEN 'Fair' WHEN credit_score < 740 THEN 'Good'
              WHEN credit_score < 800 THEN 'Very Good' ELSE 'Exceptional' END AS credit_score_segment,
         CASE WHEN estimated_salary < 5000000 THEN 'Low' WHEN estimated_salary < 15000000 THEN 'Lower Middle'
              WHEN estimated_salary < 30000000 THEN 'Middle' WHEN estimated_salary < 50000000 THEN 'Upper Middle' ELSE 'High' END AS salary_segment,
         count(*) AS customer_count, CAST(sum(credit_score) AS HUGEINT) AS n, count(credit_score) AS d
  FROM cust GROUP BY 1, 2
)
SELECT credit_score_segment, salary_segment, customer_count,
       CAST(CASE WHEN d = 0 THEN NULL ELSE CAST((n * 200 + d) // (2 * d) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(38,2)) AS avg_credit_score
FROM g
