-- Clean churn values (every column but the load stamp): one row per customer, flags and bands (DuckDB).
WITH c AS (
  SELECT * FROM churn_records WHERE CustomerId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CustomerId ORDER BY Surname NULLS LAST, CreditScore NULLS LAST, Geography NULLS LAST, Gender NULLS LAST,
    Age NULLS LAST, Tenure NULLS LAST, Balance NULLS LAST, NumOfProducts NULLS LAST, HasCrCard NULLS LAST, IsActiveMember NULLS LAST,
    EstimatedSalary NULLS LAST, Exited NULLS LAST) = 1
)
SELECT CustomerId AS customer_id, Surname AS surname, CreditScore AS credit_score, Geography AS geography, Gender AS gender, Age AS age,
       Tenure AS tenure, Balance AS balance, NumOfProducts AS num_of_products, HasCrCard <> 0 AS has_cr_card, IsActiveMember <> 0 AS is_active_member,
       EstimatedSalary AS estimated_salary, Exited <> 0 AS exited,
       CASE WHEN Age < 30 THEN 'Young' WHEN Age BETWEEN 30 AND 45 THEN 'Middle' WHEN Age BETWEEN 46 AND 60 THEN 'Senior' ELSE 'Elder' END AS age_group,
       CASE WHEN Balance = 0 THEN 'Zero' WHEN Balance < 50000 THEN 'Low' WHEN Balance < 100000 THEN 'Medium' WHEN Balance < 150000 THEN 'High' ELSE 'Very High' END AS balance_segment,
       CASE WHEN CreditScore < 580 THEN 'Poor' WHEN CreditScore < 670 THEN 'Fair' WHEN CreditScore < 740 THEN 'Good'
            WHEN CreditScore < 800 THEN 'Very Good' ELSE 'Exceptional' END AS credit_score_segment
FROM c
