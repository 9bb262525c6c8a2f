-- Rows extracted, duplicates removed, keyless rows removed and rows loaded by the raw-feed cleaning (DuckDB).
WITH m AS (
  SELECT count(*) AS rows_extracted, count(DISTINCT TransactionID) AS rows_loaded,
         CAST(max(CASE WHEN TransactionID IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_keys_removed
  FROM txn_raw_feed
)
SELECT rows_extracted, rows_extracted - rows_loaded - null_keys_removed AS duplicates_removed, null_keys_removed, rows_loaded FROM m
