"""Physical plans of the reports: filters and columns reach the scans, no Python UDF or
cartesian product touches transaction rows, and no window runs over raw transactions
without a partition."""

import re

import pytest

from bankmart.plans import activity, reports, trends


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [trends.monthly_trend_job, reports.top_customers_job, reports.segment_summary_job, reports.channel_usage_job, activity.customer_360_job],
)
def test_reports_stay_in_the_jvm(spark, sf_dir, job):
    p = plan(job(spark, sf_dir))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_scans_are_pruned_and_filtered(spark, sf_dir):
    p = plan(reports.top_customers_job(spark, sf_dir))
    feed_scan = re.search(r"FileScan parquet \[([^\]]*)\][^\n]*txn_feed", p)
    assert feed_scan
    read = {c.split("#")[0] for c in feed_scan.group(1).split(",")}
    assert read == {"transaction_id", "customer_id", "amount", "status", "landed_at"}
    assert "PushedFilters: [IsNotNull(customer_id)]" in p


def test_running_balance_window_is_partitioned_by_bucket(spark, sf_dir):
    p = plan(activity.account_running_balance_job(spark, sf_dir))
    assert "_bucket" in p


def test_bucketed_feed_needs_no_shuffle_for_current_versions(spark, tiny_dir):
    from bankmart.plans import entities as E
    from bankmart.sources.catalog import Sources

    spark.sql("CREATE DATABASE IF NOT EXISTS bucketed_sources")
    feed = Sources(spark, tiny_dir).txn_feed
    feed.write.mode("overwrite").bucketBy(8, "transaction_id").sortBy("transaction_id").saveAsTable("bucketed_sources.txn_feed")
    p = plan(E.current_transactions(Sources(spark, "catalog:bucketed_sources").txn_feed, ["status"]))
    assert "Exchange" not in p
    flat = plan(E.current_transactions(feed, ["status"]))
    assert "Exchange hashpartitioning(transaction_id" in flat
