-- Monthly count and value of successful current transactions with exact
-- month-on-month growth (DuckDB; integer cents, rounded half away from zero).
WITH cur AS (
  SELECT transaction_id, arg_max(struct_pack(transaction_date, amount, status), landed_at) AS v
  FROM txn_feed GROUP BY transaction_id
), ok AS (
  SELECT v.transaction_date AS d, v.amount AS amount FROM cur
  WHERE v.status = 'SUCCESS' AND v.transaction_date IS NOT NULL
), m AS (
  SELECT year(d) AS year, month(d) AS month, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(38,2)) AS total_value
  FROM ok GROUP BY 1, 2
), g AS (
  SELECT *, lag(total_value) OVER (ORDER BY year, month) AS previous_value FROM m
), c AS (
  SELECT *, CAST((total_value - previous_value) * 100 AS HUGEINT) AS n, CAST(previous_value * 100 AS HUGEINT) AS d FROM g
)
SELECT CAST(year AS INTEGER) AS year,
       ['Januari','Februari','Maret','April','Mei','Juni','Juli','Agustus','September','Oktober','November','Desember'][month] AS month_name,
       txn_count, total_value, previous_value,
       CAST(CASE WHEN d IS NULL OR d = 0 THEN NULL
            ELSE CAST((CASE WHEN (n < 0) <> (d < 0) THEN -1 ELSE 1 END) * ((abs(n) * 20000 + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * 0.01
       END AS DECIMAL(38,2)) AS growth_pct
FROM c ORDER BY year, month
