-- How late rows land per landing day, over every delivered row (DuckDB).
SELECT CAST(landed_at AS DATE) AS landed_date, count(*) AS rows_landed,
       count(*) FILTER (WHERE date_diff('day', transaction_date, CAST(landed_at AS DATE)) > 1) AS late_rows,
       CAST(max(date_diff('day', transaction_date, CAST(landed_at AS DATE))) AS INTEGER) AS max_lateness_days,
       count(DISTINCT transaction_date) AS distinct_days_touched
FROM txn_feed GROUP BY 1
