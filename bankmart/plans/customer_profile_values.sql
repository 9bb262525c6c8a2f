-- Clean customer profile values (every column but the load stamp) with age on 2026-01-01 and bands (DuckDB).
WITH c AS (SELECT * FROM account_holders WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_code NULLS LAST, full_name NULLS LAST, gender NULLS LAST,
    birth_date NULLS LAST, email NULLS LAST, phone NULLS LAST, segment NULLS LAST, job_segment NULLS LAST, city NULLS LAST,
    province NULLS LAST, registration_date NULLS LAST, branch_id NULLS LAST, is_active NULLS LAST, credit_score NULLS LAST,
    estimated_salary NULLS LAST) = 1)
SELECT customer_id, customer_code, full_name, gender, CAST(birth_date AS DATE) AS birth_date, email, phone, segment, job_segment, city, province,
       CAST(registration_date AS DATE) AS registration_date, branch_id, coalesce(lower(is_active) = 'true', false) AS is_active, credit_score, estimated_salary,
       CAST(date_sub('year', CAST(birth_date AS DATE), DATE '2026-01-01') AS SMALLINT) AS age,
       CASE WHEN credit_score < 580 THEN 'Poor' WHEN credit_score < 670 THEN 'Fair' WHEN credit_score < 740 THEN 'Good'
            WHEN credit_score < 800 THEN 'Very Good' ELSE 'Exceptional' END AS credit_score_segment,
       CASE WHEN estimated_salary < 5000000 THEN 'Low' WHEN estimated_salary < 15000000 THEN 'Lower Middle'
            WHEN estimated_salary < 30000000 THEN 'Middle' WHEN estimated_salary < 50000000 THEN 'Upper Middle' ELSE 'High' END AS salary_segment
FROM c
