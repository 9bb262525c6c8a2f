"""Customer, branch, channel and product reports on successful transactions.

Every report aggregates transactions to the grain of the dimension it joins
(customer, branch, channel, account) *before* the join, so the join sees one
row per key instead of every transaction, and hot accounts or customers are
collapsed by the map-side partial aggregation.  Small dimensions are
broadcast by adaptive execution when their measured size allows.
"""

from __future__ import annotations

from itertools import combinations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankmart.functions.money import as_money, exact_mean, percent
from bankmart.plans import entities as E
from bankmart.sources.catalog import Sources


def _per_key(txn: DataFrame, keys: list) -> DataFrame:
    return txn.groupBy(*keys).agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("total_value"))


def top_customers(feed: DataFrame, holders: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the largest successful value (NULL totals first, then smaller id)."""
    per = _per_key(E.successful(feed, ["customer_id", "amount"]).where(F.col("customer_id").isNotNull()), ["customer_id"])
    cust = E.customers(holders).select("customer_id", "full_name", "segment")
    joined = per.join(cust, "customer_id")
    return joined.orderBy(F.col("total_value").desc_nulls_first(), F.col("customer_id").asc()).limit(k).select(
        "customer_id", "full_name", "segment", "txn_count", as_money(F.col("total_value")).alias("total_value")
    )


def segment_summary(feed: DataFrame, holders: DataFrame) -> DataFrame:
    """Customers with a successful transaction, transaction count and value per segment."""
    per = _per_key(E.successful(feed, ["customer_id", "amount"]).where(F.col("customer_id").isNotNull()), ["customer_id"])
    joined = per.join(E.customers(holders).select("customer_id", "segment"), "customer_id")
    out = joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("txn_count").alias("txn_count"),
        as_money(F.sum("total_value")).alias("total_value"),
    )
    return out.orderBy(F.col("total_value").desc_nulls_first(), "segment")


def top_branch_per_region(feed: DataFrame, branch_offices: DataFrame, n: int = 1) -> DataFrame:
    """Branch names with the highest successful value in each region; ties kept."""
    per = _per_key(E.successful(feed, ["branch_id", "amount"]).where(F.col("branch_id").isNotNull()), ["branch_id"])
    joined = per.join(E.branches(branch_offices).select("branch_id", "branch_name", "region"), "branch_id")
    groups = joined.groupBy("region", "branch_name").agg(F.sum("txn_count").alias("txn_count"), F.sum("total_value").alias("total_value"))
    w = Window.partitionBy("region").orderBy(F.col("total_value").desc_nulls_first())
    ranked = groups.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") <= n)
    return ranked.select("region", "branch_name", "txn_count", as_money(F.col("total_value")).alias("total_value")).orderBy(
        F.col("region").asc_nulls_last(), "branch_name"
    )


def _quarterly_by_channel(feed: DataFrame, service_channels: DataFrame) -> DataFrame:
    d = F.col("transaction_date")
    txn = E.successful(feed, ["channel_id", "amount"], dated=True).where(F.col("channel_id").isNotNull())
    per = _per_key(txn, [F.year(d).alias("year"), F.quarter(d).alias("quarter"), "channel_id"])
    return per.join(E.channels(service_channels).select("channel_id", "channel_name", "is_digital"), "channel_id")


def channel_usage(feed: DataFrame, service_channels: DataFrame) -> DataFrame:
    """Successful count and value per year, quarter and channel name; busiest first in a quarter.

    Channels of one name count together, as digital if one of them is.
    """
    j = _quarterly_by_channel(feed, service_channels).groupBy("year", "quarter", "channel_name")
    j = j.agg(F.bool_or("is_digital").alias("is_digital"), F.sum("txn_count").alias("txn_count"), F.sum("total_value").alias("total_value"))
    return j.select("year", "quarter", "channel_name", "is_digital", "txn_count", as_money(F.col("total_value")).alias("total_value")).orderBy(
        "year", "quarter", F.col("txn_count").desc(), "channel_name"
    )


def digital_share(feed: DataFrame, service_channels: DataFrame) -> DataFrame:
    """Share of each quarter's successful transactions made on digital channels."""
    j = _quarterly_by_channel(feed, service_channels)
    q = j.groupBy("year", "quarter").agg(
        F.sum("txn_count").alias("txn_count"),
        F.coalesce(F.sum(F.when(F.col("is_digital"), F.col("txn_count"))), F.lit(0)).cast("long").alias("digital_count"),
    )
    return q.withColumn("digital_pct", percent(F.col("digital_count"), F.col("txn_count"))).orderBy("year", "quarter")


def product_performance(feed: DataFrame, deposit_accounts: DataFrame) -> DataFrame:
    """Successful count and mean closing balance (over transactions) per account type and product."""
    txn = E.successful(feed, ["account_id", "balance_after"])
    per = txn.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("balance_after").alias("s"), F.count("balance_after").alias("c")
    )
    j = per.join(E.accounts(deposit_accounts).select("account_id", "account_type", "product_name"), "account_id")
    g = j.groupBy("account_type", "product_name").agg(F.sum("n").alias("txn_count"), F.sum("s").alias("s"), F.sum("c").alias("c"))
    return g.select("account_type", "product_name", "txn_count", exact_mean(F.col("s"), F.col("c")).alias("avg_balance")).orderBy(
        F.col("txn_count").desc(), "account_type", "product_name"
    )


def repeated_failures(feed: DataFrame, holders: DataFrame, max_count: int = 5) -> DataFrame:
    """Customers with more than ``max_count`` failed transactions over all time."""
    txn = E.current_transactions(feed, ["customer_id", "amount", "status"]).where(
        (F.col("status") == E.FAILED) & F.col("customer_id").isNotNull()
    )
    per = txn.groupBy("customer_id").agg(F.count(F.lit(1)).alias("failed_count"), F.sum("amount").alias("failed_value"))
    per = per.where(F.col("failed_count") > max_count)
    j = per.join(E.customers(holders).select("customer_id", "full_name"), "customer_id")
    return j.select("customer_id", "full_name", "failed_count", as_money(F.col("failed_value")).alias("failed_value")).orderBy(
        F.col("failed_count").desc(), "customer_id"
    )


def customer_day_totals(feed: DataFrame) -> DataFrame:
    txn = E.successful(feed, ["customer_id", "amount"], dated=True).where(F.col("customer_id").isNotNull())
    return txn.groupBy(F.col("transaction_date").alias("full_date"), "customer_id").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("total_value")
    )


def velocity_alerts(
    feed: DataFrame, holders: DataFrame, max_count: int = 15, max_value: Decimal = Decimal("1000000000.00")
) -> DataFrame:
    """Customer-days (calendar days) above either limit, highest value first."""
    per = customer_day_totals(feed)
    per = per.where((F.col("txn_count") > max_count) | (F.col("total_value") > F.lit(max_value)))
    j = per.join(E.customers(holders).select("customer_id", "full_name"), "customer_id")
    return j.select("full_date", "customer_id", "full_name", "txn_count", as_money(F.col("total_value")).alias("total_value")).orderBy(
        F.col("total_value").desc_nulls_first(), "full_date", "customer_id"
    )


CUBE_ATTRIBUTES = ["year", "region", "segment", "channel_name"]


def management_cube(feed: DataFrame, holders: DataFrame, branch_offices: DataFrame, service_channels: DataFrame) -> DataFrame:
    """Successful transactions by year, region, segment and channel name, with every subtotal.

    ``grouped_by`` names the attributes a row is grouped by, so that a missing value
    and a subtotal stay apart.  Transactions are first added up per customer, branch,
    channel and year, then per block of customers: the sixteen groupings work on those.
    """
    txn = E.successful(feed, ["transaction_date", "branch_id", "customer_id", "channel_id", "amount"])
    per = _per_key(txn, [F.year("transaction_date").alias("year"), "branch_id", "channel_id", "customer_id"])
    named = (
        per.join(E.branches(branch_offices).select("branch_id", "region"), "branch_id", "left")
        .join(E.channels(service_channels).select("channel_id", "channel_name"), "channel_id", "left")
        .join(E.customers(holders).select("customer_id", "segment"), "customer_id", "left")
    )
    # customers as bits, a block of ids per row: subtotals merge the bits instead of repeating every customer
    block = F.bitmap_bucket_number("customer_id").alias("_block")
    bits = F.bitmap_construct_agg(F.bitmap_bit_position("customer_id")).alias("_bits")
    blocks = named.groupBy(*CUBE_ATTRIBUTES, block).agg(F.sum("txn_count").alias("txn_count"), F.sum("total_value").alias("total_value"), bits)
    sets = [[*kept, "_block"] for n in range(len(CUBE_ATTRIBUTES) + 1) for kept in combinations(CUBE_ATTRIBUTES, n)]
    merged = blocks.groupingSets([[F.col(c) for c in one] for one in sets], *CUBE_ATTRIBUTES, "_block").agg(
        *[F.grouping(c).alias(f"_all_{c}") for c in CUBE_ATTRIBUTES],
        F.sum("txn_count").alias("txn_count"), F.bitmap_count(F.bitmap_or_agg("_bits")).alias("customers"), F.sum("total_value").alias("total_value"),
    )
    out = merged.groupBy(*CUBE_ATTRIBUTES, *[f"_all_{c}" for c in CUBE_ATTRIBUTES]).agg(
        F.sum("txn_count").alias("txn_count"), F.sum("customers").alias("customer_count"), as_money(F.sum("total_value")).alias("total_value")
    )
    grouped_by = F.concat_ws(",", *[F.when(F.col(f"_all_{c}") == 0, F.lit(c)) for c in CUBE_ATTRIBUTES])
    return out.select(grouped_by.alias("grouped_by"), *CUBE_ATTRIBUTES, "txn_count", "customer_count", "total_value")


def management_cube_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``management_cube`` on the source tables under ``source_dir``."""
    s = Sources(spark, source_dir)
    return management_cube(s.txn_feed, s.account_holders, s.branch_offices, s.service_channels)


def top_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``top_customers`` on the source tables under ``source_dir``."""
    s = Sources(spark, source_dir)
    return top_customers(s.txn_feed, s.account_holders)


def segment_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``segment_summary`` on the source tables under ``source_dir``."""
    s = Sources(spark, source_dir)
    return segment_summary(s.txn_feed, s.account_holders)


def top_branch_per_region_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``top_branch_per_region`` on the source tables under ``source_dir``."""
    s = Sources(spark, source_dir)
    return top_branch_per_region(s.txn_feed, s.branch_offices)


def channel_usage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``channel_usage`` on the source tables under ``source_dir``."""
    s = Sources(spark, source_dir)
    return channel_usage(s.txn_feed, s.service_channels)


def digital_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``digital_share`` on the source tables under ``source_dir``."""
    s = Sources(spark, source_dir)
    return digital_share(s.txn_feed, s.service_channels)


def product_performance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``product_performance`` on the source tables under ``source_dir``."""
    s = Sources(spark, source_dir)
    return product_performance(s.txn_feed, s.deposit_accounts)


def repeated_failures_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``repeated_failures`` on the source tables under ``source_dir``."""
    s = Sources(spark, source_dir)
    return repeated_failures(s.txn_feed, s.account_holders)


def velocity_alerts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``velocity_alerts`` on the source tables under ``source_dir``."""
    s = Sources(spark, source_dir)
    return velocity_alerts(s.txn_feed, s.account_holders)
