"""Recurring loads of the fact: only changed months are written, and the result equals a load of everything at once."""

from datetime import datetime

from pyspark.sql import functions as F

from bankmart.plans import monthly_fact, warehouse
from bankmart.sources.store import TableStore, new_version_id, workspace

from oracle import canon

COLUMNS = [
    "transaction_id", "account_key", "customer_key", "branch_key", "channel_key", "date_key", "amount", "balance_after",
    "transaction_type", "status", "is_fraud", "fraud_type",
]


def rows(df):
    return canon(tuple(r) for r in df.select(*COLUMNS).collect())


def test_loads_in_parts_equal_one_load(spark, sf_dir):
    src = warehouse.StarSources.read(spark, sf_dir)
    store = TableStore(spark, f"{workspace(spark, 'monthly')}/{new_version_id()}")
    store.write(warehouse.load_dimensions(spark, src))
    dims = {t: store.read(t) for t in warehouse.STAR_TABLES if t.startswith("dim_")}
    cut, flag_cut = F.lit(datetime(2025, 6, 1)), F.lit(datetime(2024, 6, 1))
    late = src.txn_feed.where(F.col("landed_at") >= cut)
    monthly_fact.apply_load(store, src.txn_feed.where(F.col("landed_at") < cut), src.fraud_flags.where(F.col("flagged_at") < flag_cut), dims)
    before = monthly_fact.read_fact(store).select("transaction_id", "transaction_key").collect()
    rest = src.fraud_flags.where((F.col("flagged_at") >= flag_cut) | F.col("flagged_at").isNull())
    monthly_fact.apply_load(store, late, rest, dims)
    fact = monthly_fact.read_fact(store)
    assert rows(fact) == rows(monthly_fact.fact_rows(monthly_fact.current_for_fact(src.txn_feed), src.fraud_flags, dims))
    keys = dict(tuple(r) for r in fact.select("transaction_id", "transaction_key").collect())
    assert len(set(keys.values())) == len(keys) == fact.count()
    assert all(keys[i] == k for i, k in before)

    # the same rows again, or rows that are out of date: nothing is written
    folders = store.locations("fact_transactions/")
    again = monthly_fact.apply_load(store, late, rest, dims)
    assert again.where("inserted OR changed").count() == 0
    assert store.locations("fact_transactions/") == folders

    # made up for the test: one transaction moves to another month
    moved = fact.where("date_key BETWEEN 20240301 AND 20240331").orderBy("transaction_id").first()["transaction_id"]
    row = src.txn_feed.where(F.col("transaction_id") == moved).orderBy(F.desc("landed_at")).limit(1)
    row = row.withColumns({"transaction_date": F.lit("2024-08-15").cast("date"), "landed_at": F.lit(datetime(2027, 1, 1)).cast("timestamp_ntz")})
    monthly_fact.apply_load(store, row, rest.limit(0), dims)
    now = store.locations("fact_transactions/")
    assert {m for m in now if now[m] != folders[m]} == {"fact_transactions/2024-03", "fact_transactions/2024-08"}
    found = monthly_fact.read_fact(store).where(F.col("transaction_id") == moved).collect()
    assert [(r["date_key"], r["transaction_key"]) for r in found] == [(20240815, keys[moved])]
