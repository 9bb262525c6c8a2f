"""The standard reports on the loaded star schema, published as CSV."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.functions.money import as_money
from bankmart.plans import reports, trends
from bankmart.plans.warehouse import StarSources, fact_with_dimensions, load_star, star_store
from bankmart.sources.csv import export_csv
from bankmart.sources.store import checkpointed, workspace


def standard_reports(star: dict[str, DataFrame]) -> dict[str, tuple[DataFrame, list[str], str, str]]:
    """Each standard report with its key columns, its count and its measure."""
    ids = ["transaction_id", "customer_id", "account_id", "branch_id", "channel_id", "amount", "balance_after", "status"]
    txn = checkpointed(fact_with_dimensions(star).select(*ids, F.col("full_date").alias("transaction_date")))
    cust, acc, branches, channels = (star[f"dim_{d}"] for d in ("customers", "accounts", "branches", "channels"))
    usual = ("txn_count", "total_value")
    return {
        "daily_trend": (trends.daily_trend(txn), ["full_date"], *usual),
        "monthly_trend": (trends.monthly_trend(txn), ["year", "month_name"], *usual),
        "yearly_trend": (trends.yearly_trend(txn), ["year"], *usual),
        "top_customers": (reports.top_customers(txn, cust), ["customer_id"], *usual),
        "segment_summary": (reports.segment_summary(txn, cust), ["segment"], *usual),
        "top_branch_per_region": (reports.top_branch_per_region(txn, branches), ["region", "branch_name"], *usual),
        "channel_usage": (reports.channel_usage(txn, channels), ["year", "quarter", "channel_name"], *usual),
        "product_performance": (reports.product_performance(txn, acc), ["account_type", "product_name"], "txn_count", "avg_balance"),
        "repeated_failures": (reports.repeated_failures(txn, cust), ["customer_id"], "failed_count", "failed_value"),
        "velocity_alerts": (reports.velocity_alerts(txn, cust), ["full_date", "customer_id"], *usual),
    }


def publish_reports(spark: SparkSession, star: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write every standard report as CSV below ``folder``; returns the keys, count and measure of all their rows."""
    parts = []
    for name, (report, keys, count, measure) in standard_reports(star).items():
        report = checkpointed(report)
        export_csv(spark, report, folder, name)
        key = lambda k: (F.col(keys[k]).cast("string") if k < len(keys) else F.lit(None).cast("string")).alias(f"key_{k + 1}")
        parts.append(report.select(
            F.lit(name).alias("report_name"), *[key(k) for k in range(3)],
            F.col(count).cast("long").alias("txn_count"), as_money(F.col(measure)).alias("measure"),
        ))
    return reduce(DataFrame.unionByName, parts)


def warehouse_report_pack_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the star schema from the source tables, then publish the standard reports from it."""
    star = load_star(spark, StarSources.read(spark, source_dir), star_store(spark, source_dir))
    return publish_reports(spark, star, workspace(spark, "reports"))
