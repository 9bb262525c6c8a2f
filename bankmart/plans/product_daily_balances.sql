WITH cur AS (
    SELECT transaction_id, unnest(arg_max(struct_pack(acc := account_id, t := transaction_at, bal := balance_after, s := status), landed_at))
    FROM txn_feed GROUP BY transaction_id
), moves AS (
    SELECT acc, t::DATE AS day, arg_max(bal, struct_pack(t, transaction_id)) AS bal
    FROM cur WHERE s = 'SUCCESS' AND t IS NOT NULL AND bal IS NOT NULL GROUP BY 1, 2
), grid AS (
    SELECT a.*, d::DATE AS day FROM (SELECT DISTINCT * FROM deposit_accounts) a,
        generate_series(DATE '2023-01-01', DATE '2025-12-31', INTERVAL 1 DAY) g(d)
    WHERE a.close_date IS NULL OR d::DATE <= a.close_date
), held AS (
    SELECT grid.*, moves.bal FROM grid ASOF JOIN moves ON moves.acc = grid.account_id AND grid.day >= moves.day
)
SELECT year(day)::INT AS year, month(day)::INT AS month, account_type, product_name, currency, count(DISTINCT account_id) AS account_count,
    count(*) AS account_days,
    (sign(sum(bal)) * ((2 * abs(sum(bal) * 100)::HUGEINT + count(*)) // (2 * count(*))) / 100.0)::DECIMAL(38, 2) AS avg_daily_balance
FROM held GROUP BY 1, 2, 3, 4, 5
