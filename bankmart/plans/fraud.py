"""Fraud labels, rule back-tests, fraud rates and outlier detection."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankmart.sources.store import checkpointed
from bankmart.functions.calendar import epoch_micros
from bankmart.functions.money import as_money, exact_mean, percent, zero_money
from bankmart.operators.sequence import trailing_window
from bankmart.plans import entities as E
from bankmart.plans.reports import repeated_failures, velocity_alerts
from bankmart.sources.catalog import Sources


def fraud_label_attach(feed: DataFrame, flags: DataFrame) -> DataFrame:
    """Every current transaction with its fraud flag, type and highest score."""
    txn = E.current_transactions(feed, [])
    return E.attach_fraud_labels(txn, flags).select("transaction_id", "is_fraud", "fraud_type", "max_fraud_score")


def fraud_case_context(feed: DataFrame, flags: DataFrame) -> DataFrame:
    """Each confirmed fraud with what its account had successfully done before it.

    Whole earlier days come from one row per account and day; only days that hold a
    case are sorted by time, so a very busy account is spread over its days.
    """
    txn = E.current_transactions(feed, ["account_id", "channel_id", "transaction_at", "amount", "status"])
    txn = E.attach_fraud_labels(txn, flags).drop("max_fraud_score").withColumn("_day", F.to_date("transaction_at"))
    past = E.is_success() & F.col("transaction_at").isNotNull() & F.col("account_id").isNotNull()
    txn = checkpointed(txn.withColumn("_past", F.coalesce(past, F.lit(False))).where(F.col("_past") | F.col("is_fraud")))
    counted = lambda c: F.when(F.col("_past"), c)
    facts = {
        "count": F.count(counted(F.lit(1))),
        "frauds": F.count(counted(F.when(F.col("is_fraud"), 1))),
        "last": F.max(counted(F.col("transaction_at"))),
        "most": F.max(counted(F.col("amount"))),
        "sum": F.sum(counted(F.col("amount"))),
        "amounts": F.count(counted(F.col("amount"))),
    }
    add = {"last": F.max, "most": F.max}
    days = txn.groupBy("account_id", "_day").agg(*[agg.alias(f"_{name}") for name, agg in facts.items()])
    earlier_days = Window.partitionBy("account_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("account_id", "_day", *[add.get(n, F.sum)(f"_{n}").over(earlier_days).alias(f"_before_{n}") for n in facts])
    case_days = txn.where("is_fraud").select("account_id", "_day").distinct()
    earlier = Window.partitionBy("account_id", "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    same_day = txn.where(F.col("_day").isNotNull()).join(case_days, ["account_id", "_day"], "left_semi")
    same_day = same_day.withColumn("_at", epoch_micros(F.col("transaction_at")))
    same_day = same_day.select("transaction_id", "is_fraud", *[agg.over(earlier).alias(f"_same_{n}") for n, agg in facts.items()])
    first_use = txn.where("_past").groupBy("account_id", "channel_id").agg(F.min("transaction_at").alias("_first_use"))
    cases = txn.where("is_fraud").join(before, ["account_id", "_day"], "left")
    cases = cases.join(same_day.where("is_fraud").drop("is_fraud"), "transaction_id", "left").join(first_use, ["account_id", "channel_id"], "left")
    total = lambda n: F.coalesce(F.col(f"_before_{n}"), F.lit(0)) + F.coalesce(F.col(f"_same_{n}"), F.lit(0))
    latest = lambda n: F.greatest(f"_before_{n}", f"_same_{n}")
    return cases.select(
        "transaction_id", "account_id", "transaction_at", "amount", "fraud_type",
        total("count").alias("prior_count"), total("frauds").alias("prior_fraud_count"),
        latest("last").alias("previous_at"), latest("most").alias("prior_max_amount"),
        exact_mean(total("sum"), total("amounts")).alias("prior_avg_amount"),
        F.coalesce(F.col("_first_use") < F.col("transaction_at"), F.lit(False)).alias("known_channel"),
    )


def fraud_case_context_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``fraud_case_context`` on the source tables under ``source_dir``."""
    s = Sources(spark, source_dir)
    return fraud_case_context(s.txn_feed, s.fraud_flags)


def fraud_rate_by_channel(feed: DataFrame, flags: DataFrame, service_channels: DataFrame) -> DataFrame:
    """Confirmed fraud rate of successful transactions per year and channel."""
    txn = E.successful(feed, ["channel_id", "amount"], dated=True).where(F.col("channel_id").isNotNull())
    txn = E.attach_fraud_labels(txn, flags)
    per = txn.groupBy(F.year("transaction_date").alias("year"), "channel_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count(F.when(F.col("is_fraud"), 1)).alias("fraud_count"),
        F.sum(F.when(F.col("is_fraud"), F.col("amount"))).alias("fraud_value"),
    )
    # several channels may share a name
    j = per.join(E.channels(service_channels).select("channel_id", "channel_name"), "channel_id")
    j = j.groupBy("year", "channel_name").agg(*[F.sum(c).alias(c) for c in ("txn_count", "fraud_count", "fraud_value")])
    return j.select(
        "year", "channel_name", "txn_count", "fraud_count",
        F.coalesce(as_money(F.col("fraud_value")), zero_money()).alias("fraud_value"),
        percent(F.col("fraud_count"), F.col("txn_count")).alias("fraud_rate_pct"),
    )


def fraud_type_breakdown(feed: DataFrame, flags: DataFrame) -> DataFrame:
    """Count, value and mean investigator score of confirmed fraud per type."""
    labels = E.fraud_labels(flags).where(F.col("is_fraud"))
    txn = E.current_transactions(feed, ["amount"]).join(labels, "transaction_id")
    g = txn.groupBy("fraud_type").agg(
        F.count(F.lit(1)).alias("txn_count"),
        as_money(F.sum("amount")).alias("total_value"),
        F.sum("max_fraud_score").alias("_s"),
        F.count("max_fraud_score").alias("_c"),
    )
    return g.select("fraud_type", "txn_count", "total_value", exact_mean(F.col("_s"), F.col("_c"), 4, 4).alias("avg_score"))


def fraud_rule_backtest(feed: DataFrame, holders: DataFrame, flags: DataFrame) -> DataFrame:
    """How many labelled frauds the repeated-failure and velocity rules would have caught.

    The current versions are computed once and checkpointed; both rules and the
    fraud list start from them instead of deduplicating the feed three times.
    """
    feed = checkpointed(E.current_transactions(feed, ["customer_id", "transaction_date", "amount", "status"]).drop("landed_at"))
    fraud = E.current_transactions(feed, ["customer_id", "transaction_date"]).join(
        E.fraud_labels(flags).where(F.col("is_fraud")).select("transaction_id"), "transaction_id"
    )
    fails = repeated_failures(feed, holders).select("customer_id")
    velo = velocity_alerts(feed, holders).select(F.col("full_date").alias("transaction_date"), "customer_id")
    fraud_total = fraud.count()
    rows = [
        ("repeated_failures", fails.count(), fraud_total, fraud.join(fails, "customer_id", "left_semi").count()),
        ("velocity_alerts", velo.count(), fraud_total, fraud.join(velo, ["transaction_date", "customer_id"], "left_semi").count()),
    ]
    out = feed.sparkSession.createDataFrame(rows, "rule_name string, alert_count bigint, fraud_total bigint, fraud_caught bigint")
    return out.select(
        "rule_name", "alert_count", "fraud_total", "fraud_caught", percent(F.col("fraud_caught"), F.col("fraud_total")).alias("recall_pct")
    )


def amount_outlier_transactions(feed: DataFrame, min_count: int = 10, sigmas: float = 3.0) -> DataFrame:
    """Successful transactions above their account's mean by more than ``sigmas`` population deviations."""
    txn = E.successful(feed, ["account_id", "amount"]).where(F.col("amount").isNotNull())
    stats = txn.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg(F.col("amount").cast("double")).alias("account_mean"),
        F.stddev_pop(F.col("amount").cast("double")).alias("account_stddev"),
    ).where(F.col("_n") >= min_count)
    j = txn.join(stats, "account_id")
    j = j.where(F.col("amount").cast("double") > F.col("account_mean") + F.lit(sigmas) * F.col("account_stddev"))
    return j.select("transaction_id", "account_id", "amount", "account_mean", "account_stddev")


def rolling_24h_velocity(feed: DataFrame, max_count: int = 15, max_value: Decimal = Decimal("1000000000.00")) -> DataFrame:
    """Successful transactions at which the customer's trailing 24 hours break a velocity limit."""
    limit = max_value
    txn = E.successful(feed, ["customer_id", "transaction_at", "amount"]).where(
        F.col("transaction_at").isNotNull() & F.col("customer_id").isNotNull()
    )
    out = trailing_window(
        txn,
        "customer_id",
        "transaction_at",
        24 * 3600,
        {"window_count": F.lit(1), "window_value": F.coalesce(F.col("amount"), F.lit(0))},
    )
    out = out.where((F.col("window_count") > max_count) | (F.col("window_value") > F.lit(limit)))
    return out.select("customer_id", "transaction_id", "transaction_at", "window_count", as_money(F.col("window_value")).alias("window_value"))


def fraud_label_attach_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``fraud_label_attach`` on the source tables under ``source_dir``."""
    s = Sources(spark, source_dir)
    return fraud_label_attach(s.txn_feed, s.fraud_flags)


def fraud_rate_by_channel_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``fraud_rate_by_channel`` on the source tables under ``source_dir``."""
    s = Sources(spark, source_dir)
    return fraud_rate_by_channel(s.txn_feed, s.fraud_flags, s.service_channels)


def fraud_type_breakdown_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``fraud_type_breakdown`` on the source tables under ``source_dir``."""
    s = Sources(spark, source_dir)
    return fraud_type_breakdown(s.txn_feed, s.fraud_flags)


def fraud_rule_backtest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``fraud_rule_backtest`` on the source tables under ``source_dir``."""
    s = Sources(spark, source_dir)
    return fraud_rule_backtest(s.txn_feed, s.account_holders, s.fraud_flags)


def amount_outlier_transactions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``amount_outlier_transactions`` on the source tables under ``source_dir``."""
    return amount_outlier_transactions(Sources(spark, source_dir).txn_feed)


def rolling_24h_velocity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``rolling_24h_velocity`` on the source tables under ``source_dir``."""
    return rolling_24h_velocity(Sources(spark, source_dir).txn_feed)


def customer_risk_profile(feed: DataFrame, holders: DataFrame, flags: DataFrame) -> DataFrame:
    """One row per customer with at least one fraud signal, for case triage.

    Signals over current transactions: failed transactions above the repeated-failure
    limit, velocity-alert days, rolling 24-hour breaches, amount outliers on the
    customer's transactions, and confirmed fraud labels.  The current versions are
    computed once and checkpointed, and every signal starts from them.
    """
    cols = ["customer_id", "account_id", "status", "amount", "transaction_date", "transaction_at"]
    current = checkpointed(E.current_transactions(feed, cols).drop("landed_at"))
    cust = E.customers(holders).select("customer_id", "full_name")
    failed = current.where((F.col("status") == E.FAILED) & F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("failed_count")
    )
    velocity = velocity_alerts(current, holders).groupBy("customer_id").agg(F.count(F.lit(1)).alias("velocity_days"))
    rolling = rolling_24h_velocity(current).groupBy("customer_id").agg(F.count(F.lit(1)).alias("rolling_breaches"))
    outliers = amount_outlier_transactions(current).join(current.select("transaction_id", "customer_id"), "transaction_id")
    outliers = outliers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("outlier_count"))
    frauds = current.join(E.fraud_labels(flags).where("is_fraud").select("transaction_id"), "transaction_id")
    frauds = frauds.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("fraud_count"))
    j = cust
    for part in (failed, velocity, rolling, outliers, frauds):
        j = j.join(part, "customer_id", "left")
    counts = ["failed_count", "velocity_days", "rolling_breaches", "outlier_count", "fraud_count"]
    j = j.select("customer_id", "full_name", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
    signals = (
        (F.col("failed_count") > 5).cast("int")
        + (F.col("velocity_days") > 0).cast("int")
        + (F.col("rolling_breaches") > 0).cast("int")
        + (F.col("outlier_count") > 0).cast("int")
        + (F.col("fraud_count") > 0).cast("int")
    )
    return j.withColumn("signal_count", signals).where(F.col("signal_count") > 0)


def customer_risk_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``customer_risk_profile`` on the source tables under ``source_dir``."""
    s = Sources(spark, source_dir)
    return customer_risk_profile(s.txn_feed, s.account_holders, s.fraud_flags)
