-- Average daily successful volume on holidays, weekends and working days of 2023-2025 (DuckDB).
WITH cur AS (SELECT * FROM txn_feed QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC) = 1
), cal AS (
  SELECT CAST(d AS DATE) AS full_date,
         CASE WHEN CAST(d AS DATE) IN (SELECT holiday_date FROM public_holidays) THEN 'holiday'
              WHEN isodow(d) >= 6 THEN 'weekend' ELSE 'workday' END AS day_class
  FROM generate_series(DATE '2023-01-01', DATE '2025-12-31', INTERVAL 1 DAY) s(d)
), per AS (
  SELECT transaction_date AS full_date, count(*) AS n, sum(amount) AS v FROM cur WHERE status = 'SUCCESS' GROUP BY 1
), g AS (
  SELECT day_class, count(*) AS day_count, CAST(coalesce(sum(n), 0) AS BIGINT) AS txn_count, CAST(sum(v) AS DECIMAL(38,2)) AS total_value
  FROM cal LEFT JOIN per USING (full_date) GROUP BY 1
)
SELECT day_class, day_count, txn_count, total_value,
       CAST(CAST((txn_count * 200 + day_count) // (2 * day_count) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_daily_count
FROM g
