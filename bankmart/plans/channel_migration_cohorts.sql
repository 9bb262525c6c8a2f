WITH cur AS (
    SELECT transaction_id, unnest(arg_max(struct_pack(d := transaction_date, c := customer_id, ch := channel_id, s := status), landed_at))
    FROM txn_feed GROUP BY transaction_id
), cust AS (
    SELECT customer_id, substr(registration_date, 1, 7) AS cohort_month FROM (
        SELECT * FROM account_holders WHERE customer_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_code NULLS LAST, full_name NULLS LAST, gender NULLS LAST, birth_date NULLS LAST,
            email NULLS LAST, phone NULLS LAST, segment NULLS LAST, job_segment NULLS LAST, city NULLS LAST, province NULLS LAST, registration_date NULLS LAST,
            branch_id NULLS LAST, is_active NULLS LAST, credit_score NULLS LAST, estimated_salary NULLS LAST) = 1)
    WHERE registration_date IS NOT NULL
), months AS (
    SELECT c, strftime(d, '%Y-%m') AS m, 2 * count(*) FILTER (WHERE is_digital) > count(*) AS digital
    FROM cur JOIN (SELECT DISTINCT channel_id, is_digital FROM service_channels) h ON h.channel_id = cur.ch
    WHERE s = 'SUCCESS' AND d IS NOT NULL AND c IS NOT NULL GROUP BY 1, 2
), moved AS (
    SELECT c, min(m) AS migration_month FROM months a
    WHERE NOT EXISTS (SELECT 1 FROM months b WHERE b.c = a.c AND b.m >= a.m AND NOT b.digital) GROUP BY c
), per AS (
    SELECT cust.customer_id, cohort_month, migration_month,
        EXISTS (SELECT 1 FROM months WHERE months.c = cust.customer_id AND months.m < migration_month) AS switched
    FROM cust LEFT JOIN moved ON moved.c = cust.customer_id
)
SELECT cohort_month, migration_month, count(*) AS customer_count, count(*) FILTER (WHERE switched) AS switched_count,
    (SELECT count(*) FROM cust WHERE cust.cohort_month = per.cohort_month) AS cohort_size
FROM per GROUP BY cohort_month, migration_month
