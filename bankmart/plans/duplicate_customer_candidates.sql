-- Pairs of customers sharing a normalized email or phone (DuckDB).
WITH cust AS (SELECT * FROM account_holders WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_code NULLS LAST, full_name NULLS LAST, gender NULLS LAST,
    birth_date NULLS LAST, email NULLS LAST, phone NULLS LAST, segment NULLS LAST, job_segment NULLS LAST, city NULLS LAST,
    province NULLS LAST, registration_date NULLS LAST, branch_id NULLS LAST, is_active NULLS LAST, credit_score NULLS LAST,
    estimated_salary NULLS LAST) = 1
), k AS (
  SELECT customer_id, nullif(lower(trim(email)), '') AS email_key,
         CASE WHEN length(p) >= 8 THEN p END AS phone_key
  FROM (SELECT *, CASE WHEN starts_with(d, '62') THEN '0' || substr(d, 3) ELSE d END AS p
        FROM (SELECT *, regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g') AS d FROM cust))
), e AS (
  SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b FROM k a JOIN k b ON a.email_key = b.email_key AND a.customer_id < b.customer_id
), p AS (
  SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b FROM k a JOIN k b ON a.phone_key = b.phone_key AND a.customer_id < b.customer_id
)
SELECT customer_id_a, customer_id_b,
       CASE WHEN bool_or(src = 'e') AND bool_or(src = 'p') THEN 'both' WHEN bool_or(src = 'e') THEN 'email' ELSE 'phone' END AS match_on
FROM (SELECT *, 'e' AS src FROM e UNION ALL SELECT *, 'p' FROM p) GROUP BY 1, 2
