-- What outflows took of each inflow, oldest money first (DuckDB): overlaps of the stretches of money received and taken.
WITH cur AS (SELECT * FROM txn_feed QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC) = 1
), t AS (
  SELECT transaction_id, account_id, transaction_at, amount, transaction_type IN ('DEBIT','TRANSFER_OUT','TARIK_TUNAI','PEMBAYARAN') AS goes
  FROM cur WHERE status = 'SUCCESS' AND transaction_at IS NOT NULL AND amount > 0 AND transaction_type IS NOT NULL AND account_id IS NOT NULL
), sums AS (
  SELECT *, sum(CASE WHEN goes THEN 0 ELSE amount END) OVER w AS received, sum(CASE WHEN goes THEN amount ELSE 0 END) OVER w AS sent
  FROM t WINDOW w AS (PARTITION BY account_id ORDER BY transaction_at, transaction_id ROWS UNBOUNDED PRECEDING)
), points AS (
  SELECT *, sent - greatest(0, max(sent - received) OVER (PARTITION BY account_id ORDER BY transaction_at, transaction_id ROWS UNBOUNDED PRECEDING)) AS taken
  FROM sums
), steps AS (
  SELECT *, coalesce(lag(taken) OVER (PARTITION BY account_id ORDER BY transaction_at, transaction_id), 0) AS taken_before FROM points
), shares AS (
  SELECT i.transaction_id, i.account_id, i.transaction_at AS received_at, i.amount, o.transaction_at AS spent_at,
         CASE WHEN o.goes THEN least(i.received, o.taken) - greatest(i.received - i.amount, o.taken_before) END AS part
  FROM steps i LEFT JOIN steps o
    ON o.goes AND o.account_id = i.account_id AND o.taken_before < i.received AND o.taken > i.received - i.amount AND o.taken > o.taken_before
  WHERE NOT i.goes
)
SELECT transaction_id, account_id, received_at, amount,
       CAST(coalesce(sum(part), 0) AS DECIMAL(38,2)) AS spent_value,
       CAST(coalesce(sum(part) FILTER (spent_at <= received_at + INTERVAL 24 HOURS), 0) AS DECIMAL(38,2)) AS spent_24h_value,
       CASE WHEN sum(part) = amount THEN max(spent_at) END AS emptied_at
FROM shares GROUP BY transaction_id, account_id, received_at, amount
