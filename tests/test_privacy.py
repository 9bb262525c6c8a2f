"""Erasure of customers who have left, and extracts with tokens in place of ids."""

import hashlib
import hmac

from pyspark.sql import functions as F

from bankmart.plans import entities as E
from bankmart.plans import privacy, reports, warehouse
from bankmart.sources.catalog import Sources
from bankmart.sources.store import TableStore, new_version_id, workspace


def rows(df):
    return sorted(map(repr, df.collect()))


def test_erased_customers_stay_erased_and_totals_stay_the_same(spark, tiny_dir):
    store = TableStore(spark, f"{workspace(spark, 'erasure-test')}/{new_version_id()}")
    src = warehouse.StarSources.read(spark, tiny_dir)
    star = warehouse.load_star(spark, src, store)
    before = star["dim_customers"].collect()
    by_segment = lambda s: rows(reports.segment_summary(warehouse.fact_with_dimensions(s).withColumnRenamed("full_date", "transaction_date"), s["dim_customers"]))
    totals = by_segment(star)
    accounts = {}
    for a in star["dim_accounts"].collect():
        accounts.setdefault(a.customer_id, set()).add(a.status)
    left = {r.customer_id for r in before if accounts.get(r.customer_id) == {"CLOSED"}}
    assert left

    erased = privacy.erase_left_customers(store)
    assert {r.customer_id for r in erased.collect()} == left and erased.columns == ["customer_id"]
    assert store.superseded("dim_customers")
    want = {r.customer_id: (r.customer_key, r.segment, *([None] * 3 if r.customer_id in left else [r.full_name, r.city, r.job_segment])) for r in before}
    now = lambda: {r.customer_id: (r.customer_key, r.segment, r.full_name, r.city, r.job_segment) for r in store.read("dim_customers").collect()}
    assert now() == want
    again = warehouse.load_star(spark, src, store)
    assert now() == want and by_segment(again) == totals
    folder = store.location("dim_customers")
    privacy.erase_left_customers(store)
    assert store.location("dim_customers") == folder


def test_tokens_need_the_secret(spark, tiny_dir):
    ids = spark.createDataFrame([(1,), (2,), (None,)], "id long")
    got = ids.select("id", *[privacy.keyed_token(s, k, F.col("id")) for s, k in ((b"s", "account"), (b"s" * 70, "account"), (b"s", "customer"))]).collect()
    mac = lambda s, k, i: None if i is None else hmac.new(s, f"{k}:{i}".encode(), hashlib.sha256).hexdigest()
    assert [tuple(r) for r in got] == [(i, mac(b"s", "account", i), mac(b"s" * 70, "account", i), mac(b"s", "customer", i)) for i in (1, 2, None)]

    spark.conf.set(privacy.SECRET, "made up for the test")
    try:
        extract = privacy.pseudonymous_extract_job(spark, tiny_dir)
        s = Sources(spark, tiny_dir)
        txn = E.current_transactions(s.txn_feed, ["account_id", "customer_id", "amount", "status"]).collect()
        want = sorted((mac(b"made up for the test", "account", r.account_id), str(r.amount), str(r.status)) for r in txn)
        assert sorted((r.account_token, str(r.amount), str(r.status)) for r in extract.collect()) == want
    finally:
        spark.conf.unset(privacy.SECRET)
    known = {r.customer_id: r for r in E.customers(s.account_holders).collect()}
    assert extract.where("segment IS NOT NULL").count() == sum(bool(known.get(r.customer_id) and known[r.customer_id].segment) for r in txn)
    assert extract.where("age_group IS NULL").count() == sum(r.customer_id not in known for r in txn)
