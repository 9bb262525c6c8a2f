-- Accounts whose status, dates and successful transactions contradict each other (DuckDB).
WITH cur AS (SELECT * FROM txn_feed QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC) = 1
), acc AS (SELECT DISTINCT * FROM deposit_accounts), act AS (
  SELECT a.account_id,
         count(*) FILTER (WHERE t.transaction_date > a.close_date) AS after_close,
         count(*) FILTER (WHERE t.transaction_date < a.open_date) AS before_open
  FROM cur t JOIN acc a ON t.account_id = a.account_id
  WHERE t.status = 'SUCCESS' AND t.transaction_date IS NOT NULL GROUP BY 1
)
SELECT account_id, 'closed_without_date' AS violation, CAST(0 AS BIGINT) AS txn_count FROM acc WHERE status = 'CLOSED' AND close_date IS NULL
UNION ALL SELECT account_id, 'close_before_open', 0 FROM acc WHERE close_date < open_date
UNION ALL SELECT account_id, 'date_on_open_account', 0 FROM acc WHERE status IS DISTINCT FROM 'CLOSED' AND close_date IS NOT NULL
UNION ALL SELECT account_id, 'activity_after_close', after_close FROM act WHERE after_close > 0
UNION ALL SELECT account_id, 'activity_before_open', before_open FROM act WHERE before_open > 0
