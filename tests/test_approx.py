"""Approximate summaries stay within their stated error bounds against exact answers."""

import os

import pytest
from pyspark.sql import functions as F

from bankmart.plans import approx
from bankmart.plans import entities as E
from bankmart.sources.catalog import Sources

from conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "odd"])
def feed(spark, request):
    return Sources(spark, os.path.join(data_root(), request.param)).txn_feed


def test_distinct_customers_within_five_percent(feed):
    got = {r.full_date: r.approx_customers for r in approx.approx_distinct_customers_daily(feed).collect()}
    ok = E.successful(feed, ["customer_id"], dated=True).where(F.col("customer_id").isNotNull())
    exact = {r.d: r.n for r in ok.groupBy(F.col("transaction_date").alias("d")).agg(F.countDistinct("customer_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_quantiles_within_one_percent_of_rank(feed):
    got = approx.approx_amount_quantiles(feed).collect()
    ok = E.successful(feed, ["transaction_type", "amount"]).where(F.col("amount").isNotNull() & F.col("transaction_type").isNotNull())
    amounts = {}
    for r in ok.select("transaction_type", F.col("amount").cast("double").alias("a")).collect():
        amounts.setdefault(r.transaction_type, []).append(r.a)
    assert {r.transaction_type for r in got} == set(amounts)
    for r in got:
        values = amounts[r.transaction_type]
        n = len(values)
        assert r.row_count == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x < v for x in values) <= (q + 0.01) * n


def test_heavy_accounts_bounds(feed):
    got = {r.account_id: r.approx_count for r in approx.approx_heavy_accounts(feed).collect()}
    ok = E.successful(feed, ["account_id"])
    n = ok.count()
    exact = {r.account_id: r.c for r in ok.groupBy("account_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert all(a in got for a, c in exact.items() if c >= 0.01 * n)
    assert all(exact[a] >= 0.009 * n for a in got)
    assert all(abs(got[a] - exact[a]) <= 0.01 * exact[a] for a in got)
