-- Per account: counts, successful inflow and outflow, net flow, first and last activity (DuckDB).
WITH cur AS (SELECT * FROM txn_feed QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC) = 1
), g AS (
  SELECT account_id, count(*) AS txn_count, count(*) FILTER (WHERE status = 'SUCCESS') AS success_count,
    CAST(coalesce(sum(amount) FILTER (WHERE status = 'SUCCESS' AND transaction_type IS NOT NULL
         AND transaction_type NOT IN ('DEBIT','TRANSFER_OUT','TARIK_TUNAI','PEMBAYARAN')), 0) AS DECIMAL(38,2)) AS inflow_value,
    CAST(coalesce(sum(amount) FILTER (WHERE status = 'SUCCESS'
         AND transaction_type IN ('DEBIT','TRANSFER_OUT','TARIK_TUNAI','PEMBAYARAN')), 0) AS DECIMAL(38,2)) AS outflow_value,
    min(transaction_at) AS first_at, max(transaction_at) AS last_at
  FROM cur GROUP BY 1
)
SELECT account_id, txn_count, success_count, inflow_value, outflow_value, CAST(inflow_value - outflow_value AS DECIMAL(38,2)) AS net_flow, first_at, last_at FROM g
