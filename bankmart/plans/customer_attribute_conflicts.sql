-- Customers delivered in two or more distinct versions, with the columns that disagree (DuckDB).
WITH d AS (SELECT DISTINCT * FROM account_holders WHERE customer_id IS NOT NULL), g AS (
  SELECT customer_id, count(*) AS version_count,
    list_filter([
      CASE WHEN count(DISTINCT customer_code) + max(CASE WHEN customer_code IS NULL THEN 1 ELSE 0 END) > 1 THEN 'customer_code' END,
      CASE WHEN count(DISTINCT full_name) + max(CASE WHEN full_name IS NULL THEN 1 ELSE 0 END) > 1 THEN 'full_name' END,
      CASE WHEN count(DISTINCT gender) + max(CASE WHEN gender IS NULL THEN 1 ELSE 0 END) > 1 THEN 'gender' END,
      CASE WHEN count(DISTINCT birth_date) + max(CASE WHEN birth_date IS NULL THEN 1 ELSE 0 END) > 1 THEN 'birth_date' END,
      CASE WHEN count(DISTINCT email) + max(CASE WHEN email IS NULL THEN 1 ELSE 0 END) > 1 THEN 'email' END,
      CASE WHEN count(DISTINCT phone) + max(CASE WHEN phone IS NULL THEN 1 ELSE 0 END) > 1 THEN 'phone' END,
      CASE WHEN count(DISTINCT segment) + max(CASE WHEN segment IS NULL THEN 1 ELSE 0 END) > 1 THEN 'segment' END,
      CASE WHEN count(DISTINCT job_segment) + max(CASE WHEN job_segment IS NULL THEN 1 ELSE 0 END) > 1 THEN 'job_segment' END,
      CASE WHEN count(DISTINCT city) + max(CASE WHEN city IS NULL THEN 1 ELSE 0 END) > 1 THEN 'city' END,
      CASE WHEN count(DISTINCT province) + max(CASE WHEN province IS NULL THEN 1 ELSE 0 END) > 1 THEN 'province' END,
      CASE WHEN count(DISTINCT registration_date) + max(CASE WHEN registration_date IS NULL THEN 1 ELSE 0 END) > 1 THEN 'registration_date' END,
      CASE WHEN count(DISTINCT branch_id) + max(CASE WHEN branch_id IS NULL THEN 1 ELSE 0 END) > 1 THEN 'branch_id' END,
      CASE WHEN count(DISTINCT is_active) + max(CASE WHEN is_active IS NULL THEN 1 ELSE 0 END) > 1 THEN 'is_active' END,
      CASE WHEN count(DISTINCT credit_score) + max(CASE WHEN credit_score IS NULL THEN 1 ELSE 0 END) > 1 THEN 'credit_score' END,
      CASE WHEN count(DISTINCT estimated_salary) + max(CASE WHEN estimated_salary IS NULL THEN 1 ELSE 0 END) > 1 THEN 'estimated_salary' END
    ], lambda x: x IS NOT NULL) AS differing_columns
  FROM d GROUP BY 1
)
SELECT * FROM g WHERE version_count >= 2
