-- Running net flow per account over successful transactions ordered by time then id (DuckDB).
WITH cur AS (SELECT * FROM txn_feed QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC) = 1
), t AS (
  SELECT transaction_id, account_id, transaction_at,
         CAST(CASE WHEN transaction_type IN ('DEBIT','TRANSFER_OUT','TARIK_TUNAI','PEMBAYARAN') THEN -amount ELSE amount END AS DECIMAL(15,2)) AS signed_amount
  FROM cur WHERE status = 'SUCCESS' AND transaction_at IS NOT NULL AND amount IS NOT NULL AND transaction_type IS NOT NULL
)
SELECT transaction_id, account_id, transaction_at, signed_amount,
       CAST(sum(signed_amount) OVER (PARTITION BY account_id ORDER BY transaction_at, transaction_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_net_flow
FROM t
