"""Streaming jobs on hand-made landing files: corrections revise past days, restarts
apply nothing twice, and the first row ever seen per id wins."""

import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

from bankmart.plans import monthly_fact, warehouse
from bankmart.sources.store import TableStore
from bankmart.streaming import incremental as inc

FEED = (
    "transaction_id long, transaction_code string, account_id long, customer_id long, branch_id int, channel_id int, "
    "transaction_date date, transaction_at timestamp_ntz, transaction_type string, amount decimal(15,2), "
    "balance_before decimal(15,2), balance_after decimal(15,2), status string, reference_no string, landed_at timestamp_ntz"
)


def row(tid, day, amount, status, landed):
    return (tid, f"TRX{tid:010d}", 1, 9, 1, 1, day, datetime(2024, 1, 1), "DEBIT", Decimal(amount), None, None, status, "REF", landed)


def test_daily_totals_revise_days_and_survive_restarts(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    d1, d2 = date(2024, 1, 1), date(2024, 1, 2)
    first = [row(1, d1, "10.00", "SUCCESS", datetime(2024, 1, 1, 1)), row(2, d1, "5.00", "SUCCESS", datetime(2024, 1, 1, 2))]
    # a correction of transaction 1 (now failed) and a late older version of transaction 2 that must be ignored
    second = [row(1, d1, "10.00", "FAILED", datetime(2024, 1, 3)), row(2, d2, "99.00", "SUCCESS", datetime(2024, 1, 1, 0)),
              row(3, d2, "7.00", "SUCCESS", datetime(2024, 1, 3))]

    def run():
        stream = inc.landing_stream(spark, f"{root}/landing/*", spark.createDataFrame([], FEED).schema, 1)
        inc.stream_daily_totals(spark, stream, f"{root}/log", f"{root}/checkpoint")

    spark.createDataFrame(first, FEED).coalesce(1).write.parquet(f"{root}/landing/a")
    run()
    assert sorted(tuple(r) for r in inc.read_daily_totals(spark, f"{root}/log").collect()) == [(d1, 2, Decimal("15.00"))]
    spark.createDataFrame(second, FEED).coalesce(1).write.parquet(f"{root}/landing/b")
    run()
    run()
    want = [(d1, 1, Decimal("5.00")), (d2, 1, Decimal("7.00"))]
    assert sorted(tuple(r) for r in inc.read_daily_totals(spark, f"{root}/log").collect()) == want
    inc.compact_daily_totals(spark, f"{root}/log")
    assert sorted(tuple(r) for r in inc.read_daily_totals(spark, f"{root}/log").collect()) == want


def test_the_stream_loads_the_fact_of_the_warehouse(spark, tiny_dir):
    """Rows that arrive late or again, labels that come after their transaction, a restart and a replayed batch."""
    root = tempfile.mkdtemp(prefix="stream-")
    src = warehouse.StarSources.read(spark, tiny_dir)
    store = TableStore(spark, f"{root}/star")
    early = src.txn_feed.where("landed_at < '2025-01-01'")
    src.txn_feed, feed = early, src.txn_feed
    flags, late_flags = src.fraud_flags, src.fraud_flags.where("transaction_id % 2 = 0")
    src.fraud_flags = late_flags
    first = warehouse.load_star(spark, src, store)["fact_transactions"]
    keys = {r.transaction_id: r.transaction_key for r in first.collect()}

    rest = feed.where("landed_at >= '2025-01-01'").orderBy("landed_at")
    for part, rows in enumerate((rest.where("landed_at < '2025-07-01'"), rest.where("landed_at >= '2025-07-01'"))):
        rows.coalesce(1).write.parquet(f"{root}/landing/{part}")
        inc.refresh_fact(spark, inc.landing_stream(spark, f"{root}/landing/*", feed.schema, 1), flags if part else late_flags, store, f"{root}/checkpoint")
    fact = monthly_fact.read_fact(store)
    dims = {t: store.read(t) for t in warehouse.STAR_TABLES if t.startswith("dim_")}
    want = monthly_fact.fact_rows(monthly_fact.current_for_fact(feed), flags, dims)
    compared = want.columns
    assert sorted(map(repr, fact.select(*compared).collect())) == sorted(map(repr, want.collect()))
    now = {r.transaction_id: r.transaction_key for r in fact.collect()}
    assert keys.items() <= now.items() and len(set(now.values())) == len(now)

    # a full load of everything finds nothing left to write
    folders = store.locations("")
    src.txn_feed, src.fraud_flags = feed, flags
    warehouse.load_star(spark, src, store)
    assert store.locations("") == folders

    # the last batch is delivered again, as after a crash before its progress was recorded
    os.remove(f"{root}/checkpoint/commits/1")
    os.remove(f"{root}/checkpoint/commits/.1.crc")
    pointers = os.listdir(f"{root}/star/_pointers")
    inc.refresh_fact(spark, inc.landing_stream(spark, f"{root}/landing/*", feed.schema, 1), flags, store, f"{root}/checkpoint")
    assert os.path.exists(f"{root}/checkpoint/commits/1") and os.listdir(f"{root}/star/_pointers") == pointers


def test_feed_cleaning_keeps_first_row_ever_seen(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    cols = ["TransactionID", "AccountID", "TransactionAmount", "TransactionDate", "TransactionType", "Location", "DeviceID", "IPAddress",
            "MerchantID", "Channel", "CustomerAge", "CustomerOccupation", "TransactionDuration", "LoginAttempts", "AccountBalance",
            "PreviousTransactionDate"]
    schema = ", ".join(f"{c} string" for c in cols)

    def raw(tid, amount):
        return (tid, "AC1", amount, "2024-01-01 10:00:00", "Debit", "X", "D1", "10.0.0.1", "M1", "Online", "35", "Nurse", "60", "1", "5.00", None)

    phases = [[raw("T1", "1.00"), raw("T2", "2.00"), raw("T1", "9.00")], [raw("T1", "7.00"), raw("T3", "N/A"), raw(None, "4.00")]]
    for i, p in enumerate(phases):
        spark.createDataFrame(p, schema).coalesce(1).write.parquet(f"{root}/landing/{i}")
        stream = inc.landing_stream(spark, f"{root}/landing/*", spark.createDataFrame([], schema).schema)
        inc.clean_feed_stream(spark, stream, f"{root}/log", f"{root}/checkpoint")
    got = {r.transaction_id: r.transaction_amount for r in inc.read_clean_feed(spark, f"{root}/log").collect()}
    assert got == {"T1": Decimal("1.00"), "T2": Decimal("2.00"), "T3": None}
    assert os.path.isdir(f"{root}/checkpoint")
