-- Hours from a pending first version to the first settled version (DuckDB).
WITH v AS (SELECT DISTINCT * FROM txn_feed), first AS (
  SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at, status) = 1
), settled AS (
  SELECT v.* FROM v JOIN first f USING (transaction_id)
  WHERE v.status IN ('SUCCESS', 'FAILED') AND v.landed_at > f.landed_at
  QUALIFY row_number() OVER (PARTITION BY v.transaction_id ORDER BY v.landed_at, v.status) = 1
)
SELECT f.transaction_id, f.landed_at AS pending_landed_at, s.landed_at AS resolved_landed_at, s.status AS resolved_status,
       CAST(date_diff('hour', f.landed_at, s.landed_at) - CASE WHEN f.landed_at + INTERVAL (date_diff('hour', f.landed_at, s.landed_at)) HOUR > s.landed_at THEN 1 ELSE 0 END AS BIGINT) AS hours_to_resolve
FROM first f JOIN settled s USING (transaction_id) WHERE f.status = 'PENDING'
