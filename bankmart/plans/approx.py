"""Approximate summaries with bounded memory: distinct counts, quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.operators.sketches import heavy_hitters
from bankmart.plans import entities as E
from bankmart.sources.catalog import Sources


def approx_distinct_customers_daily(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers with a successful transaction per day."""
    txn = E.successful(feed, ["customer_id"], dated=True).where(F.col("customer_id").isNotNull())
    return txn.groupBy(F.col("transaction_date").alias("full_date")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")
    )


def approx_amount_quantiles(feed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of successful amounts per type (rank error 1/accuracy)."""
    txn = E.successful(feed, ["transaction_type", "amount"]).where(F.col("amount").isNotNull() & F.col("transaction_type").isNotNull())
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    g = txn.groupBy("transaction_type").agg(F.count(F.lit(1)).alias("row_count"), q.alias("_q"))
    return g.select("transaction_type", "row_count", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_heavy_accounts(feed: DataFrame, support: float = 0.01, error: float = 0.0002) -> DataFrame:
    """Accounts carrying at least ``support`` of all successful transactions (one counting pass)."""
    txn = E.successful(feed, ["account_id"])
    return heavy_hitters(txn, "account_id", support, error)


def approx_distinct_customers_daily_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``approx_distinct_customers_daily`` on the source tables under ``source_dir``."""
    return approx_distinct_customers_daily(Sources(spark, source_dir).txn_feed)


def approx_amount_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``approx_amount_quantiles`` on the source tables under ``source_dir``."""
    return approx_amount_quantiles(Sources(spark, source_dir).txn_feed)


def approx_heavy_accounts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``approx_heavy_accounts`` on the source tables under ``source_dir``."""
    return approx_heavy_accounts(Sources(spark, source_dir).txn_feed)
