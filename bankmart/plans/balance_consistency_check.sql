-- Current transactions whose closing balance is not opening balance plus or minus the amount (DuckDB).
WITH cur AS (SELECT * FROM txn_feed QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC) = 1
), t AS (
  SELECT transaction_id, transaction_type, balance_after,
         CAST(CASE WHEN transaction_type IN ('DEBIT','TRANSFER_OUT','TARIK_TUNAI','PEMBAYARAN') THEN balance_before - amount ELSE balance_before + amount END AS DECIMAL(16,2)) AS expected_balance_after
  FROM cur WHERE balance_before IS NOT NULL AND amount IS NOT NULL AND transaction_type IS NOT NULL AND balance_after IS NOT NULL
)
SELECT transaction_id, transaction_type, expected_balance_after, balance_after, CAST(balance_after - expected_balance_after AS DECIMAL(17,2)) AS difference
FROM t WHERE balance_after <> expected_balance_after
