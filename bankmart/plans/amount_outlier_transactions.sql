-- Successful transactions above their account mean by more than three population deviations (DuckDB).
WITH cur AS (SELECT * FROM txn_feed QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC) = 1
), t AS (SELECT * FROM cur WHERE status = 'SUCCESS' AND amount IS NOT NULL), s AS (
  SELECT account_id, count(*) AS n, avg(CAST(amount AS DOUBLE)) AS account_mean, stddev_pop(CAST(amount AS DOUBLE)) AS account_stddev FROM t GROUP BY 1
)
SELECT t.transaction_id, t.account_id, t.amount, s.account_mean, s.account_stddev
FROM t JOIN s USING (account_id)
WHERE s.n >= 10 AND CAST(t.amount AS DOUBLE) > s.account_mean + 3 * s.account_stddev
