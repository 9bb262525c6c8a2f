"""Star-schema loads: idempotent reruns, stable keys and all-or-nothing writes."""

import os
import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from bankmart.operators.upsert import LoadCheckError
from bankmart.plans import entities as E
from bankmart.plans import warehouse
from bankmart.sources.store import TableStore


def test_star_load_twice_keeps_keys(spark, tiny_dir):
    store = TableStore(spark, tempfile.mkdtemp(prefix="star-"))
    src = warehouse.StarSources.read(spark, tiny_dir)
    first = warehouse.load_star(spark, src, store)
    counts = {r.table_name: r.row_count for r in warehouse.star_counts(first).collect()}
    holders = src.account_holders
    assert counts["dim_date"] == 1096
    assert counts["dim_customers"] == holders.where("customer_id is not null").select("customer_id").distinct().count()
    assert counts["fact_transactions"] == src.txn_feed.select("transaction_id").distinct().count()
    keys1 = {r.transaction_id: r.transaction_key for r in first["fact_transactions"].collect()}
    cust1 = {r.customer_id: r.customer_key for r in first["dim_customers"].collect()}
    second = warehouse.load_star(spark, src, store)
    assert {r.transaction_id: r.transaction_key for r in second["fact_transactions"].collect()} == keys1
    assert {r.customer_id: r.customer_key for r in second["dim_customers"].collect()} == cust1
    fact = second["fact_transactions"]
    assert fact.select("transaction_key").distinct().count() == fact.count()


def test_fact_matches_current_versions_and_labels(spark, tiny_dir):
    store = TableStore(spark, tempfile.mkdtemp(prefix="star-"))
    src = warehouse.StarSources.read(spark, tiny_dir)
    fact = warehouse.load_star(spark, src, store)["fact_transactions"]
    cur = E.current_transactions(src.txn_feed, ["status", "amount"])
    joined = fact.join(cur.withColumnRenamed("status", "s").withColumnRenamed("amount", "a"), "transaction_id")
    assert joined.where(~F.col("status").eqNullSafe(F.col("s")) | ~F.col("amount").eqNullSafe(F.col("a"))).count() == 0
    labelled = E.fraud_labels(src.fraud_flags).where("is_fraud").select("transaction_id")
    frauds = fact.where("is_fraud").select("transaction_id")
    assert sorted(frauds.collect()) == sorted(labelled.join(cur, "transaction_id").select("transaction_id").collect())


def test_failed_check_writes_nothing(spark, tiny_dir):
    root = tempfile.mkdtemp(prefix="star-")
    store = TableStore(spark, root)
    src = warehouse.StarSources.read(spark, tiny_dir)
    # a transaction dated outside the calendar, made up for the test
    bad = src.txn_feed.limit(1).withColumn("transaction_id", F.lit(-1).cast("long")).withColumn("transaction_date", F.lit(date(2030, 1, 1)))
    src.txn_feed = src.txn_feed.unionByName(bad)
    with pytest.raises(LoadCheckError):
        warehouse.load_star(spark, src, store)
    assert not os.path.exists(os.path.join(root, TableStore.POINTERS))
    assert all(store.read(t) is None for t in warehouse.STAR_TABLES)
    assert os.listdir(root) == []
