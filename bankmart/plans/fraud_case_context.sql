WITH cur AS (
    SELECT transaction_id, unnest(arg_max(struct_pack(acc := account_id, ch := channel_id, t := transaction_at, a := amount, s := status), landed_at))
    FROM txn_feed GROUP BY transaction_id
), cases AS (
    SELECT cur.*, f.fraud_type FROM cur JOIN (
        SELECT transaction_id, min(fraud_type) AS fraud_type FROM fraud_flags WHERE is_fraud GROUP BY 1) f USING (transaction_id)
), past AS (
    SELECT cur.*, transaction_id IN (SELECT transaction_id FROM cases) AS fraud FROM cur WHERE s = 'SUCCESS'
)
SELECT c.transaction_id, any_value(c.acc) AS account_id, any_value(c.t) AS transaction_at, any_value(c.a) AS amount, any_value(c.fraud_type) AS fraud_type,
    count(p.transaction_id) AS prior_count, count(*) FILTER (WHERE p.fraud) AS prior_fraud_count, max(p.t) AS previous_at, max(p.a) AS prior_max_amount,
    (((2 * (sum(p.a) * 100)::HUGEINT + count(p.a)) // (2 * count(p.a))) / 100.0)::DECIMAL(38, 2) AS prior_avg_amount,
    coalesce(bool_or(p.ch = c.ch), false) AS known_channel
FROM cases c LEFT JOIN past p ON p.acc = c.acc AND p.t < c.t
GROUP BY c.transaction_id
