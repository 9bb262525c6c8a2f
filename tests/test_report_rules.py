"""Report rules on small hand-made rows: NULL totals, ties, limits at their boundaries."""

from datetime import date, datetime
from decimal import Decimal

from bankmart.plans import reports

FEED = (
    "transaction_id long, transaction_code string, account_id long, customer_id long, branch_id int, channel_id int, "
    "transaction_date date, transaction_at timestamp_ntz, transaction_type string, amount decimal(15,2), "
    "balance_before decimal(15,2), balance_after decimal(15,2), status string, reference_no string, landed_at timestamp_ntz"
)
HOLDERS = (
    "customer_id long, customer_code string, full_name string, gender string, birth_date string, email string, phone string, "
    "segment string, job_segment string, city string, province string, registration_date string, branch_id int, "
    "is_active string, credit_score short, estimated_salary decimal(18,2)"
)
BRANCHES = "branch_id int, branch_code string, branch_name string, city string, province string, region string, branch_type string, open_date date, is_active boolean"


def txn(tid, cust, amount, status="SUCCESS", day=date(2024, 5, 1), branch=1, landed=datetime(2024, 5, 2)):
    amt = None if amount is None else Decimal(amount)
    return (tid, f"TRX{tid:010d}", 1, cust, branch, 1, day, datetime(2024, 5, 1, 10), "DEBIT", amt, None, None, status, "REF", landed)


def holder(cid, name):
    # names made up for the test
    return (cid, f"CST{cid:06d}", name, "F", "1990-01-01", None, None, "RETAIL", None, None, None, "2020-01-01", 1, "true", 700, Decimal("1"))


def test_null_total_ranks_first_in_top_customers(spark):
    rows = [txn(1, 10, None), txn(2, 20, "500.00"), txn(3, 30, "900.00"), txn(3, 30, "1.00", landed=datetime(2024, 5, 1))]  # an older version of transaction 3
    holders = [holder(10, "Nol"), holder(20, "Dua"), holder(30, "Tiga")]
    out = reports.top_customers(spark.createDataFrame(rows, FEED), spark.createDataFrame(holders, HOLDERS), k=2).collect()
    assert [(r.customer_id, r.total_value) for r in out] == [(10, None), (30, Decimal("900.00"))]


def test_top_branch_keeps_ties_and_merges_namesakes(spark):
    rows = [txn(1, 1, "100.00", branch=1), txn(2, 1, "100.00", branch=2), txn(3, 1, "60.00", branch=3), txn(4, 1, "40.00", branch=4)]
    branches = [
        (1, "B1", "Alpha", "c", "p", "NORTH", "KCU", date(2000, 1, 1), True),
        (2, "B2", "Beta", "c", "p", "NORTH", "KCU", date(2000, 1, 1), True),
        (3, "B3", "Gamma", "c", "p", "SOUTH", "KCU", date(2000, 1, 1), True),
        (4, "B4", "Gamma", "c", "p", "SOUTH", "KCU", date(2000, 1, 1), True),
        (4, "B4", "Gamma", "c", "p", "SOUTH", "KCU", date(2000, 1, 1), True),
    ]
    out = reports.top_branch_per_region(spark.createDataFrame(rows, FEED), spark.createDataFrame(branches, BRANCHES)).collect()
    assert sorted((r.region, r.branch_name, r.txn_count, r.total_value) for r in out) == [
        ("NORTH", "Alpha", 1, Decimal("100.00")), ("NORTH", "Beta", 1, Decimal("100.00")), ("SOUTH", "Gamma", 2, Decimal("100.00"))]


def test_repeated_failures_limit_is_strict(spark):
    rows = [txn(i, 5, "1.00", status="FAILED") for i in range(1, 6)] + [txn(i, 6, "1.00", status="FAILED") for i in range(10, 16)]
    out = reports.repeated_failures(spark.createDataFrame(rows, FEED), spark.createDataFrame([holder(5, "Lima"), holder(6, "Enam")], HOLDERS))
    assert [(r.customer_id, r.failed_count) for r in out.collect()] == [(6, 6)]


def test_velocity_limits_at_the_boundary(spark):
    day1, day2, day3, day4 = date(2024, 1, 1), date(2024, 1, 2), date(2024, 1, 3), date(2024, 1, 4)
    rows = [txn(i, 7, "1.00", day=day1) for i in range(1, 16)]
    rows += [txn(i, 7, "1.00", day=day2) for i in range(100, 116)]
    rows += [txn(200, 7, "1000000000.00", day=day3), txn(201, 7, "1000000000.01", day=day4)]
    out = reports.velocity_alerts(spark.createDataFrame(rows, FEED), spark.createDataFrame([holder(7, "Tujuh")], HOLDERS)).collect()
    assert sorted((r.full_date, r.txn_count) for r in out) == [(day2, 16), (day4, 1)]
