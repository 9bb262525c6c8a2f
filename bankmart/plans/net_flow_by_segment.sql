-- Monthly successful inflow, outflow and net flow per customer segment (DuckDB).
WITH cur AS (SELECT * FROM txn_feed QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC) = 1
), cust AS (SELECT * FROM account_holders WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_code NULLS LAST, full_name NULLS LAST, gender NULLS LAST,
    birth_date NULLS LAST, email NULLS LAST, phone NULLS LAST, segment NULLS LAST, job_segment NULLS LAST, city NULLS LAST,
    province NULLS LAST, registration_date NULLS LAST, branch_id NULLS LAST, is_active NULLS LAST, credit_score NULLS LAST,
    estimated_salary NULLS LAST) = 1
), g AS (
  SELECT CAST(year(t.transaction_date) AS INTEGER) AS year, CAST(month(t.transaction_date) AS INTEGER) AS month, c.segment,
    CAST(coalesce(sum(t.amount) FILTER (WHERE t.transaction_type IS NOT NULL AND t.transaction_type NOT IN ('DEBIT','TRANSFER_OUT','TARIK_TUNAI','PEMBAYARAN')), 0) AS DECIMAL(38,2)) AS inflow_value,
    CAST(coalesce(sum(t.amount) FILTER (WHERE t.transaction_type IN ('DEBIT','TRANSFER_OUT','TARIK_TUNAI','PEMBAYARAN')), 0) AS DECIMAL(38,2)) AS outflow_value
  FROM cur t JOIN cust c ON t.customer_id = c.customer_id
  WHERE t.status = 'SUCCESS' AND t.transaction_date IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, CAST(inflow_value - outflow_value AS DECIMAL(38,2)) AS net_flow FROM g
