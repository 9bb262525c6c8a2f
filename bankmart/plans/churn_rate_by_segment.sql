-- Exit rate and exact mean balance per geography and age group of the cleaned churn extract (DuckDB).
WITH c AS (
  SELECT * FROM churn_records WHERE CustomerId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CustomerId ORDER BY Surname NULLS LAST, CreditScore NULLS LAST, Geography NULLS LAST, Gender NULLS LAST,
    Age NULLS LAST, Tenure NULLS LAST, Balance NULLS LAST, NumOfProducts NULLS LAST, HasCrCard NULLS LAST, IsActiveMember NULLS LAST,
    EstimatedSalary NULLS LAST, Exited NULLS LAST) = 1
), g AS (
  SELECT Geography AS geography,
         CASE WHEN Age < 30 THEN 'Young' WHEN Age BETWEEN 30 AND 45 THEN 'Middle' WHEN Age BETWEEN 46 AND 60 THEN 'Senior' ELSE 'Elder' END AS age_group,
         count(*) AS customer_count, count(*) FILTER (WHERE Exited <> 0) AS exited_count,
         CAST(sum(Balance) * 100 AS HUGEINT) AS n, count(Balance) * 100 AS d
  FROM c GROUP BY 1, 2
)
SELECT geography, age_group, customer_count, exited_count,
       CAST(CAST((exited_count * 20000 + customer_count) // (2 * customer_count) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS exit_rate_pct,
       CAST(CASE WHEN d = 0 THEN NULL ELSE CAST((CASE WHEN n < 0 THEN -1 ELSE 1 END) * ((abs(n) * 200 + d) // (2 * d)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(38,2)) AS avg_balance
FROM g
