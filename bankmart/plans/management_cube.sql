WITH cur AS (
    SELECT transaction_id, unnest(arg_max(struct_pack(d := transaction_date, b := branch_id, c := customer_id, ch := channel_id, a := amount, s := status), landed_at))
    FROM txn_feed GROUP BY transaction_id
), cust AS (
    SELECT * FROM account_holders WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_code NULLS LAST, full_name NULLS LAST, gender NULLS LAST, birth_date NULLS LAST,
        email NULLS LAST, phone NULLS LAST, segment NULLS LAST, job_segment NULLS LAST, city NULLS LAST, province NULLS LAST, registration_date NULLS LAST,
        branch_id NULLS LAST, is_active NULLS LAST, credit_score NULLS LAST, estimated_salary NULLS LAST) = 1
), j AS (
    SELECT year(cur.d)::INT AS year, b.region, k.segment, h.channel_name, cur.c, cur.a
    FROM cur LEFT JOIN (SELECT DISTINCT branch_id, region FROM branch_offices) b ON b.branch_id = cur.b
    LEFT JOIN (SELECT DISTINCT channel_id, channel_name FROM service_channels) h ON h.channel_id = cur.ch
    LEFT JOIN cust k ON k.customer_id = cur.c
    WHERE cur.s = 'SUCCESS'
)
SELECT concat_ws(',', CASE WHEN grouping(year) = 0 THEN 'year' END, CASE WHEN grouping(region) = 0 THEN 'region' END,
        CASE WHEN grouping(segment) = 0 THEN 'segment' END, CASE WHEN grouping(channel_name) = 0 THEN 'channel_name' END) AS grouped_by,
    year, region, segment, channel_name, count(*) AS txn_count, count(DISTINCT c) AS customer_count, sum(a)::DECIMAL(38, 2) AS total_value
FROM j GROUP BY CUBE (year, region, segment, channel_name)
HAVING count(*) > 0
