-- The current version of each transaction with the number of distinct delivered versions (DuckDB).
WITH cur AS (SELECT * FROM txn_feed QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC) = 1), n AS (SELECT transaction_id, count(DISTINCT landed_at) AS version_count FROM txn_feed GROUP BY 1)
SELECT cur.*, n.version_count FROM cur JOIN n USING (transaction_id)
