-- Recency, frequency and monetary scores from exact ranks (DuckDB).
WITH cur AS (SELECT * FROM txn_feed QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC) = 1
), g AS (
  SELECT customer_id, CAST(date_diff('day', max(transaction_date), DATE '2026-01-01') AS INTEGER) AS recency_days,
         count(*) AS frequency, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS monetary
  FROM cur WHERE status = 'SUCCESS' AND customer_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1
), r AS (
  SELECT *, count(*) OVER () AS n,
         rank() OVER (ORDER BY recency_days ASC) AS rr, rank() OVER (ORDER BY frequency DESC) AS fr, rank() OVER (ORDER BY monetary DESC) AS mr
  FROM g
)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(5 - (5 * (rr - 1)) // n AS INTEGER) AS r_score, CAST(5 - (5 * (fr - 1)) // n AS INTEGER) AS f_score, CAST(5 - (5 * (mr - 1)) // n AS INTEGER) AS m_score
FROM r
