"""Account and customer activity reports on the current transactions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankmart.sources.store import checkpointed
from bankmart.functions.calendar import iso_weekday, year_month_text
from bankmart.functions.money import as_money, exact_mean, exact_ratio, percent, zero_money
from bankmart.operators.ordering import rank_global
from bankmart.operators.sequence import running_total
from bankmart.plans import entities as E
from bankmart.sources.catalog import Sources

AS_OF = date(2026, 1, 1)


def _signed_amount():
    kind = F.col("transaction_type")
    return F.when(E.is_outflow(kind), -F.col("amount")).when(E.is_inflow(kind), F.col("amount"))


def _flow_sums():
    kind = F.col("transaction_type")
    inflow = F.coalesce(F.sum(F.when(E.is_inflow(kind), F.col("amount"))), zero_money())
    outflow = F.coalesce(F.sum(F.when(E.is_outflow(kind), F.col("amount"))), zero_money())
    return inflow, outflow


def customer_360(holders: DataFrame, deposit_accounts: DataFrame, feed: DataFrame, flags: DataFrame) -> DataFrame:
    """One wide row per customer: profile, account count, activity and fraud history."""
    cust = E.customers(holders).select("customer_id", "full_name", "segment")
    acc = deposit_accounts.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.countDistinct("account_id").alias("account_count")
    )
    txn = E.current_transactions(feed, ["customer_id", "amount", "status", "transaction_at"]).where(F.col("customer_id").isNotNull())
    txn = E.attach_fraud_labels(txn, flags.select("transaction_id", "is_fraud", "fraud_type", "fraud_score"))
    ok = E.is_success()
    act = txn.groupBy("customer_id").agg(
        F.count(F.when(ok, 1)).alias("success_count"),
        F.sum(F.when(ok, F.col("amount"))).alias("success_value"),
        F.count(F.when(F.col("status") == E.FAILED, 1)).alias("failed_count"),
        F.max("transaction_at").alias("last_transaction_at"),
        F.count(F.when(F.col("is_fraud"), 1)).alias("fraud_count"),
    )
    j = cust.join(acc, "customer_id", "left").join(act, "customer_id", "left")
    return j.select(
        "customer_id",
        "full_name",
        "segment",
        F.coalesce("account_count", F.lit(0)).cast("long").alias("account_count"),
        F.coalesce("success_count", F.lit(0)).cast("long").alias("success_count"),
        F.coalesce(as_money(F.col("success_value")), zero_money()).alias("success_value"),
        F.coalesce("failed_count", F.lit(0)).cast("long").alias("failed_count"),
        "last_transaction_at",
        F.coalesce("fraud_count", F.lit(0)).cast("long").alias("fraud_count"),
    )


def account_activity_summary(feed: DataFrame) -> DataFrame:
    """Per account: counts, successful inflow and outflow, net flow, first and last activity."""
    txn = E.current_transactions(feed, ["account_id", "amount", "status", "transaction_type", "transaction_at"])
    ok = E.is_success()
    kind = F.col("transaction_type")
    inflow = F.coalesce(F.sum(F.when(ok & E.is_inflow(kind), F.col("amount"))), zero_money())
    outflow = F.coalesce(F.sum(F.when(ok & E.is_outflow(kind), F.col("amount"))), zero_money())
    g = txn.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count(F.when(ok, 1)).alias("success_count"),
        as_money(inflow).alias("inflow_value"),
        as_money(outflow).alias("outflow_value"),
        F.min("transaction_at").alias("first_at"),
        F.max("transaction_at").alias("last_at"),
    )
    return g.select(
        "account_id", "txn_count", "success_count", "inflow_value", "outflow_value",
        as_money(F.col("inflow_value") - F.col("outflow_value")).alias("net_flow"), "first_at", "last_at",
    )


def account_running_balance(feed: DataFrame) -> DataFrame:
    """Running net flow of each account through its successful transactions in time order."""
    txn = E.successful(feed, ["account_id", "transaction_at", "amount", "transaction_type"])
    txn = txn.where(F.col("transaction_at").isNotNull() & F.col("amount").isNotNull() & F.col("transaction_type").isNotNull())
    txn = txn.select("transaction_id", "account_id", "transaction_at", _signed_amount().cast("decimal(15,2)").alias("signed_amount"))
    out = running_total(
        txn, "account_id", ["transaction_at", "transaction_id"], "signed_amount", F.date_trunc("hour", "transaction_at"), "running_net_flow"
    )
    return out.select("transaction_id", "account_id", "transaction_at", "signed_amount", "running_net_flow")


def dormant_account_detection(deposit_accounts: DataFrame, feed: DataFrame, as_of: date = AS_OF, idle_days: int = 180) -> DataFrame:
    """Active accounts without a successful transaction in the ``idle_days`` before ``as_of``."""
    acc = E.accounts(deposit_accounts).where(F.col("status") == "ACTIVE").select("account_id", "customer_id", "account_type")
    last = E.successful(feed, ["account_id", "transaction_date"]).groupBy("account_id").agg(
        F.max("transaction_date").alias("last_success_date")
    )
    j = acc.join(last, "account_id", "left")
    cutoff = F.date_sub(F.lit(as_of), idle_days)
    j = j.where(F.col("last_success_date").isNull() | (F.col("last_success_date") < cutoff))
    return j.select(
        "account_id", "customer_id", "account_type", "last_success_date",
        F.datediff(F.lit(as_of), F.col("last_success_date")).cast("int").alias("idle_for_days"),
    )


def branch_monthly_ranking(feed: DataFrame, branch_offices: DataFrame) -> DataFrame:
    """Monthly successful value per branch ranked inside its region."""
    d = F.col("transaction_date")
    txn = E.successful(feed, ["branch_id", "amount"], dated=True).where(F.col("branch_id").isNotNull())
    per = txn.groupBy("branch_id", F.year(d).alias("year"), F.month(d).alias("month")).agg(
        F.count(F.lit(1)).alias("txn_count"), as_money(F.sum("amount")).alias("total_value")
    )
    j = per.join(E.branches(branch_offices).select("branch_id", "branch_name", "region"), "branch_id")
    w = Window.partitionBy("region", "year", "month").orderBy(F.col("total_value").desc_nulls_first())
    return j.select("region", "branch_id", "branch_name", "year", "month", "txn_count", "total_value", F.rank().over(w).alias("region_rank"))


def net_flow_by_segment(feed: DataFrame, holders: DataFrame) -> DataFrame:
    """Monthly inflow, outflow and net flow of successful transactions per customer segment."""
    d = F.col("transaction_date")
    txn = E.successful(feed, ["customer_id", "amount", "transaction_type"], dated=True).where(F.col("customer_id").isNotNull())
    kind = F.col("transaction_type")
    per = txn.groupBy("customer_id", F.year(d).alias("year"), F.month(d).alias("month")).agg(
        F.sum(F.when(E.is_inflow(kind), F.col("amount"))).alias("i"), F.sum(F.when(E.is_outflow(kind), F.col("amount"))).alias("o")
    )
    j = per.join(E.customers(holders).select("customer_id", "segment"), "customer_id")
    g = j.groupBy("year", "month", "segment").agg(
        as_money(F.coalesce(F.sum("i"), zero_money())).alias("inflow_value"),
        as_money(F.coalesce(F.sum("o"), zero_money())).alias("outflow_value"),
    )
    return g.withColumn("net_flow", as_money(F.col("inflow_value") - F.col("outflow_value")))


def hourly_activity_profile(feed: DataFrame) -> DataFrame:
    """Successful volume by ISO weekday and hour of transaction_at."""
    txn = E.successful(feed, ["transaction_at", "amount"]).where(F.col("transaction_at").isNotNull())
    t = F.col("transaction_at")
    return txn.groupBy(iso_weekday(F.to_date(t)).alias("day_of_week"), F.hour(t).alias("hour")).agg(
        F.count(F.lit(1)).alias("txn_count"), as_money(F.sum("amount")).alias("total_value")
    ).orderBy("day_of_week", "hour")


def calendar_days(spark: SparkSession, start: date, end: date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive (size bounded by the span)."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("full_date"))


def holiday_workday_volume(
    spark: SparkSession, feed: DataFrame, holidays: DataFrame, start: date = date(2023, 1, 1), end: date = date(2025, 12, 31)
) -> DataFrame:
    """Average daily successful volume on holidays, weekends and working days."""
    hol = holidays.select(F.col("holiday_date").alias("full_date")).distinct().withColumn("_hol", F.lit(True))
    cal = calendar_days(spark, start, end).join(hol, "full_date", "left")
    cls = F.when(F.col("_hol"), "holiday").when(iso_weekday(F.col("full_date")) >= 6, "weekend").otherwise("workday")
    cal = cal.select("full_date", cls.alias("day_class"))
    per_day = E.successful(feed, ["amount"], dated=True).groupBy(F.col("transaction_date").alias("full_date")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("v")
    )
    j = cal.join(per_day, "full_date", "left")
    g = j.groupBy("day_class").agg(
        F.count(F.lit(1)).alias("day_count"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("txn_count"),
        as_money(F.sum("v")).alias("total_value"),
    )
    return g.withColumn("avg_daily_count", exact_ratio(F.col("txn_count"), F.col("day_count")))


def currency_split(feed: DataFrame, deposit_accounts: DataFrame) -> DataFrame:
    """Successful count and value per year and account currency, unconverted."""
    txn = E.successful(feed, ["account_id", "amount"], dated=True)
    per = txn.groupBy("account_id", F.year("transaction_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("v")
    )
    j = per.join(E.accounts(deposit_accounts).select("account_id", "currency"), "account_id", "left")
    return j.groupBy("year", "currency").agg(F.sum("n").alias("txn_count"), as_money(F.sum("v")).alias("total_value"))


def failure_rate_by_channel(feed: DataFrame, service_channels: DataFrame) -> DataFrame:
    """Share of failed transactions per quarter and channel (all statuses counted)."""
    d = F.col("transaction_date")
    txn = E.current_transactions(feed, ["channel_id", "status", "transaction_date"]).where(d.isNotNull() & F.col("channel_id").isNotNull())
    counts = ["txn_count", "failed_count", "pending_count"]
    per = txn.groupBy(F.year(d).alias("year"), F.quarter(d).alias("quarter"), "channel_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count(F.when(F.col("status") == E.FAILED, 1)).alias("failed_count"),
        F.count(F.when(F.col("status") == E.PENDING, 1)).alias("pending_count"),
    )
    # several channels may share a name
    j = per.join(E.channels(service_channels).select("channel_id", "channel_name"), "channel_id")
    j = j.groupBy("year", "quarter", "channel_name").agg(*[F.sum(c).alias(c) for c in counts])
    return j.select(
        "year", "quarter", "channel_name", "txn_count", "failed_count", "pending_count",
        percent(F.col("failed_count"), F.col("txn_count")).alias("failed_pct"),
    )


def cohort_activity_retention(holders: DataFrame, feed: DataFrame) -> DataFrame:
    """Monthly active customers of each registration-month cohort."""
    cust = E.customers(holders).select("customer_id", F.substring("registration_date", 1, 7).alias("cohort_month")).where(
        F.col("cohort_month").isNotNull()
    )
    size = cust.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    txn = E.successful(feed, ["customer_id"], dated=True).where(F.col("customer_id").isNotNull())
    active = txn.select("customer_id", year_month_text(F.col("transaction_date")).alias("activity_month")).distinct()
    j = active.join(cust, "customer_id").groupBy("cohort_month", "activity_month").agg(F.count(F.lit(1)).alias("active_customers"))
    j = j.join(size, "cohort_month")
    return j.select(
        "cohort_month", "activity_month", "cohort_size", "active_customers",
        percent(F.col("active_customers"), F.col("cohort_size")).alias("active_pct"),
    )


def channel_migration_cohorts(holders: DataFrame, feed: DataFrame, service_channels: DataFrame) -> DataFrame:
    """Customers per registration month and month from which they stayed mostly digital.

    A month is mostly digital if more than half of the customer's transactions in it
    are.  The migration month is the first one after the last month that is not.
    """
    cust = E.customers(holders).select("customer_id", F.substring("registration_date", 1, 7).alias("cohort_month")).where(
        F.col("cohort_month").isNotNull()
    )
    txn = E.successful(feed, ["customer_id", "channel_id"], dated=True).where(F.col("customer_id").isNotNull())
    txn = txn.join(E.channels(service_channels).select("channel_id", "is_digital"), "channel_id")
    month = year_month_text(F.col("transaction_date")).alias("month")
    mostly_digital = 2 * F.count(F.when(F.col("is_digital"), 1)) > F.count(F.lit(1))
    months = txn.groupBy("customer_id", month).agg(mostly_digital.alias("digital"))
    last_other = F.max(F.when(~F.col("digital"), F.col("month"))).over(Window.partitionBy("customer_id"))
    months = months.withColumn("_last_other", last_other)
    after = F.col("_last_other").isNull() | (F.col("month") > F.col("_last_other"))
    moved = months.groupBy("customer_id").agg(
        F.min(F.when(after, F.col("month"))).alias("migration_month"), F.min("month").alias("_first_month")
    )
    switched = F.col("_first_month") < F.col("migration_month")
    out = cust.join(moved, "customer_id", "left").groupBy("cohort_month", "migration_month").agg(
        F.count(F.lit(1)).alias("customer_count"), F.count(F.when(switched, 1)).alias("switched_count")
    )
    cohort = Window.partitionBy("cohort_month")
    return out.withColumn("cohort_size", F.sum("customer_count").over(cohort))


def product_daily_balances(
    feed: DataFrame, deposit_accounts: DataFrame, start: date = date(2023, 1, 1), end: date = date(2025, 12, 31)
) -> DataFrame:
    """Mean daily balance per month, account type, product and currency.

    A closing balance holds from its day until the account's next transaction day, the
    account's closing or ``end``.  Each such span is cut at month ends and weighted by its
    days, so the work grows with transactions and months, not with calendar days.
    """
    txn = E.successful(feed, ["account_id", "transaction_at", "balance_after"])
    txn = txn.where(F.col("transaction_at").isNotNull() & F.col("balance_after").isNotNull() & F.col("account_id").isNotNull())
    day = F.to_date("transaction_at").alias("day")
    last = F.max_by("balance_after", F.struct("transaction_at", "transaction_id")).alias("balance")
    days = txn.groupBy("account_id", day).agg(last)
    following = F.lead("day").over(Window.partitionBy("account_id").orderBy("day"))
    spans = days.withColumn("_next", following)
    spans = spans.join(E.accounts(deposit_accounts).select("account_id", "account_type", "product_name", "currency", "close_date"), "account_id")
    spans = spans.withColumns({
        "_from": F.greatest("day", F.lit(start)),
        "_to": F.least(F.date_sub("_next", 1), "close_date", F.lit(end)),
    }).where(F.col("_from") <= F.col("_to"))
    month = F.explode(F.sequence(F.trunc("_from", "month"), F.trunc("_to", "month"), F.expr("interval 1 month")))
    spans = spans.withColumn("_month", month)
    held = F.datediff(F.least("_to", F.last_day("_month")), F.greatest("_from", "_month")) + 1
    group = ["_month", "account_type", "product_name", "currency"]
    per_account = spans.withColumn("_days", held).groupBy("account_id", *group).agg(
        F.sum("_days").alias("_days"), F.sum(F.col("balance") * F.col("_days").cast("decimal(5,0)")).alias("_sum")
    )
    out = per_account.groupBy(*group).agg(
        F.count(F.lit(1)).alias("account_count"), F.sum("_days").alias("account_days"), F.sum("_sum").alias("_sum")
    )
    return out.select(
        F.year("_month").alias("year"), F.month("_month").alias("month"), "account_type", "product_name", "currency",
        "account_count", "account_days", exact_mean(F.col("_sum"), F.col("account_days")).alias("avg_daily_balance"),
    )


def customer_monthly_snapshot(feed: DataFrame) -> DataFrame:
    """Per customer and month: activity, accounts and channels used (a feature table)."""
    d = F.col("transaction_date")
    txn = E.current_transactions(feed, ["customer_id", "transaction_date", "status", "amount", "account_id", "channel_id"])
    txn = txn.where(F.col("customer_id").isNotNull() & d.isNotNull())
    ok = E.is_success()
    return txn.groupBy("customer_id", F.year(d).alias("year"), F.month(d).alias("month")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count(F.when(ok, 1)).alias("success_count"),
        F.coalesce(as_money(F.sum(F.when(ok, F.col("amount")))), zero_money()).alias("success_value"),
        F.count(F.when(F.col("status") == E.FAILED, 1)).alias("failed_count"),
        F.countDistinct("account_id").alias("distinct_accounts"),
        F.countDistinct("channel_id").alias("distinct_channels"),
    )


def rfm_segments(feed: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 from exact global ranks.

    The per-customer metrics are checkpointed; the three ranks and the customer
    count all read that one materialized table.
    """
    txn = E.successful(feed, ["customer_id", "amount"], dated=True).where(F.col("customer_id").isNotNull())
    per = txn.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of), F.max("transaction_date")).cast("int").alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        as_money(F.coalesce(F.sum("amount"), zero_money())).alias("monetary"),
    )
    per = checkpointed(per)
    n = per.count()
    ranked = rank_global(per, "recency_days", ascending=True, out="_rr")
    ranked = rank_global(ranked, "frequency", ascending=False, out="_fr")
    ranked = rank_global(ranked, "monetary", ascending=False, out="_mr")
    ranked = ranked.withColumn("_n", F.lit(max(n, 1)).cast("long"))

    def score(r):
        # 5 - floor(5 * (rank - 1) / n), with an exact integer division
        scaled = F.lit(5) * (F.col(r) - 1)
        return (F.lit(5) - (scaled - scaled % F.col("_n")) / F.col("_n")).cast("int")

    return ranked.select(
        "customer_id", "recency_days", "frequency", "monetary",
        score("_rr").alias("r_score"), score("_fr").alias("f_score"), score("_mr").alias("m_score"),
    )


def top_accounts_per_branch_month(feed: DataFrame, n: int = 3) -> DataFrame:
    """The n accounts with the highest successful value per branch and month; ties kept."""
    d = F.col("transaction_date")
    txn = E.successful(feed, ["branch_id", "account_id", "amount"], dated=True).where(F.col("branch_id").isNotNull())
    per = txn.groupBy("branch_id", F.year(d).alias("year"), F.month(d).alias("month"), "account_id").agg(
        F.count(F.lit(1)).alias("txn_count"), as_money(F.sum("amount")).alias("total_value")
    )
    w = Window.partitionBy("branch_id", "year", "month").orderBy(F.col("total_value").desc_nulls_first())
    return per.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= n)


def type_mix_monthly(feed: DataFrame) -> DataFrame:
    """Monthly successful count and value per type with its share of the month."""
    d = F.col("transaction_date")
    txn = E.successful(feed, ["transaction_type", "amount"], dated=True)
    per = txn.groupBy(F.year(d).alias("year"), F.month(d).alias("month"), "transaction_type").agg(
        F.count(F.lit(1)).alias("txn_count"), as_money(F.sum("amount")).alias("total_value")
    )
    month_total = F.sum("txn_count").over(Window.partitionBy("year", "month"))
    return per.withColumn("count_share_pct", percent(F.col("txn_count"), month_total))


def digital_adoption(feed: DataFrame, service_channels: DataFrame) -> DataFrame:
    """Customers whose first successful digital transaction falls in each month, with the running total."""
    txn = E.successful(feed, ["customer_id", "channel_id"], dated=True).where(F.col("customer_id").isNotNull())
    digital = E.channels(service_channels).where(F.col("is_digital")).select("channel_id")
    firsts = txn.join(digital, "channel_id", "left_semi").groupBy("customer_id").agg(F.min("transaction_date").alias("d"))
    per = firsts.groupBy(F.year("d").alias("year"), F.month("d").alias("month")).agg(F.count(F.lit(1)).alias("new_adopters"))
    w = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0)
    return per.withColumn("cumulative_adopters", F.sum("new_adopters").over(w)).orderBy("year", "month")


def account_month_end_balance(feed: DataFrame) -> DataFrame:
    """Closing balance of each account at the end of every month with a successful transaction."""
    txn = E.successful(feed, ["account_id", "transaction_at", "balance_after"])
    txn = txn.where(F.col("transaction_at").isNotNull() & F.col("balance_after").isNotNull())
    t = F.col("transaction_at")
    g = txn.groupBy("account_id", F.year(t).alias("year"), F.month(t).alias("month")).agg(
        F.max(F.struct("transaction_at", "transaction_id", "balance_after")).alias("_last"), F.count(F.lit(1)).alias("txn_count")
    )
    return g.select(
        "account_id", "year", "month", F.col("_last.balance_after").alias("closing_balance"),
        F.col("_last.transaction_id").alias("last_transaction_id"), "txn_count",
    )


def late_arrival_report(feed: DataFrame) -> DataFrame:
    """How late rows land, per landing day, over every delivered row."""
    landed = F.to_date("landed_at")
    lateness = F.datediff(landed, F.col("transaction_date"))
    return feed.groupBy(landed.alias("landed_date")).agg(
        F.count(F.lit(1)).alias("rows_landed"),
        F.count(F.when(lateness > 1, 1)).alias("late_rows"),
        F.max(lateness).cast("int").alias("max_lateness_days"),
        F.countDistinct("transaction_date").alias("distinct_days_touched"),
    ).orderBy("landed_date")


def pending_resolution_time(feed: DataFrame) -> DataFrame:
    """Hours from a transaction's first (pending) version to its first settled version."""
    first = F.min(F.struct("landed_at", "status"))
    settled = F.min(F.when(F.col("status").isin(E.SUCCESS, E.FAILED), F.struct("landed_at", "status")))
    g = feed.groupBy("transaction_id").agg(first.alias("_first"), settled.alias("_settled"))
    g = g.where((F.col("_first.status") == E.PENDING) & F.col("_settled").isNotNull())
    return g.select(
        "transaction_id",
        F.col("_first.landed_at").alias("pending_landed_at"),
        F.col("_settled.landed_at").alias("resolved_landed_at"),
        F.col("_settled.status").alias("resolved_status"),
        F.timestamp_diff("HOUR", F.col("_first.landed_at"), F.col("_settled.landed_at")).alias("hours_to_resolve"),
    )


def latest_transaction_versions(feed: DataFrame) -> DataFrame:
    """The current version of every transaction with the number of versions delivered."""
    cur = E.current_transactions(feed)
    versions = feed.groupBy("transaction_id").agg(F.countDistinct("landed_at").alias("version_count"))
    return cur.join(versions, "transaction_id").select(*feed.columns, "version_count")


def account_owner_attach(feed: DataFrame, deposit_accounts: DataFrame) -> DataFrame:
    """Each transaction with its account's owner and branch, flagging a different delivered customer."""
    txn = E.current_transactions(feed, ["account_id", "customer_id"])
    acc = E.accounts(deposit_accounts).select(
        "account_id", F.col("customer_id").alias("owner_customer_id"), F.col("branch_id").alias("owner_branch_id"), F.lit(True).alias("_known")
    )
    j = txn.join(acc, "account_id", "left")
    mismatch = F.when(F.col("_known"), ~F.col("customer_id").eqNullSafe(F.col("owner_customer_id")))
    return j.select("transaction_id", "account_id", "owner_customer_id", "owner_branch_id", mismatch.alias("owner_mismatch"))


def balance_consistency_check(feed: DataFrame) -> DataFrame:
    """Current transactions whose closing balance is not opening balance plus or minus the amount."""
    txn = E.current_transactions(feed, ["transaction_type", "amount", "balance_before", "balance_after"])
    txn = txn.where(
        F.col("balance_before").isNotNull() & F.col("amount").isNotNull() & F.col("transaction_type").isNotNull() & F.col("balance_after").isNotNull()
    )
    expected = E.balance_after(F.col("balance_before"), F.col("amount"), F.col("transaction_type"))
    txn = txn.withColumn("expected_balance_after", expected.cast("decimal(16,2)"))
    txn = txn.where(F.col("balance_after") != F.col("expected_balance_after"))
    return txn.select(
        "transaction_id", "transaction_type", "expected_balance_after", "balance_after",
        (F.col("balance_after") - F.col("expected_balance_after")).cast("decimal(17,2)").alias("difference"),
    )


def customer_360_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``customer_360`` on the source tables under ``source_dir``."""
    s = Sources(spark, source_dir)
    return customer_360(s.account_holders, s.deposit_accounts, s.txn_feed, s.fraud_flags)


def account_activity_summary_job(spark, source_dir):
    """Run ``account_activity_summary`` on the source tables under ``source_dir``."""
    return account_activity_summary(Sources(spark, source_dir).txn_feed)


def account_running_balance_job(spark, source_dir):
    """Run ``account_running_balance`` on the source tables under ``source_dir``."""
    return account_running_balance(Sources(spark, source_dir).txn_feed)


def dormant_account_detection_job(spark, source_dir):
    """Run ``dormant_account_detection`` on the source tables under ``source_dir``."""
    s = Sources(spark, source_dir)
    return dormant_account_detection(s.deposit_accounts, s.txn_feed)


def branch_monthly_ranking_job(spark, source_dir):
    """Run ``branch_monthly_ranking`` on the source tables under ``source_dir``."""
    s = Sources(spark, source_dir)
    return branch_monthly_ranking(s.txn_feed, s.branch_offices)


def net_flow_by_segment_job(spark, source_dir):
    """Run ``net_flow_by_segment`` on the source tables under ``source_dir``."""
    s = Sources(spark, source_dir)
    return net_flow_by_segment(s.txn_feed, s.account_holders)


def hourly_activity_profile_job(spark, source_dir):
    """Run ``hourly_activity_profile`` on the source tables under ``source_dir``."""
    return hourly_activity_profile(Sources(spark, source_dir).txn_feed)


def holiday_workday_volume_job(spark, source_dir):
    """Run ``holiday_workday_volume`` on the source tables under ``source_dir``."""
    s = Sources(spark, source_dir)
    return holiday_workday_volume(spark, s.txn_feed, s.public_holidays)


def currency_split_job(spark, source_dir):
    """Run ``currency_split`` on the source tables under ``source_dir``."""
    s = Sources(spark, source_dir)
    return currency_split(s.txn_feed, s.deposit_accounts)


def failure_rate_by_channel_job(spark, source_dir):
    """Run ``failure_rate_by_channel`` on the source tables under ``source_dir``."""
    s = Sources(spark, source_dir)
    return failure_rate_by_channel(s.txn_feed, s.service_channels)


def cohort_activity_retention_job(spark, source_dir):
    """Run ``cohort_activity_retention`` on the source tables under ``source_dir``."""
    s = Sources(spark, source_dir)
    return cohort_activity_retention(s.account_holders, s.txn_feed)


def channel_migration_cohorts_job(spark, source_dir):
    """Run ``channel_migration_cohorts`` on the source tables under ``source_dir``."""
    s = Sources(spark, source_dir)
    return channel_migration_cohorts(s.account_holders, s.txn_feed, s.service_channels)


def product_daily_balances_job(spark, source_dir):
    """Run ``product_daily_balances`` on the source tables under ``source_dir``."""
    s = Sources(spark, source_dir)
    return product_daily_balances(s.txn_feed, s.deposit_accounts)


def customer_monthly_snapshot_job(spark, source_dir):
    """Run ``customer_monthly_snapshot`` on the source tables under ``source_dir``."""
    return customer_monthly_snapshot(Sources(spark, source_dir).txn_feed)


def rfm_segments_job(spark, source_dir):
    """Run ``rfm_segments`` on the source tables under ``source_dir``."""
    return rfm_segments(Sources(spark, source_dir).txn_feed)


def top_accounts_per_branch_month_job(spark, source_dir):
    """Run ``top_accounts_per_branch_month`` on the source tables under ``source_dir``."""
    return top_accounts_per_branch_month(Sources(spark, source_dir).txn_feed)


def type_mix_monthly_job(spark, source_dir):
    """Run ``type_mix_monthly`` on the source tables under ``source_dir``."""
    return type_mix_monthly(Sources(spark, source_dir).txn_feed)


def digital_adoption_job(spark, source_dir):
    """Run ``digital_adoption`` on the source tables under ``source_dir``."""
    s = Sources(spark, source_dir)
    return digital_adoption(s.txn_feed, s.service_channels)


def account_month_end_balance_job(spark, source_dir):
    """Run ``account_month_end_balance`` on the source tables under ``source_dir``."""
    return account_month_end_balance(Sources(spark, source_dir).txn_feed)


def late_arrival_report_job(spark, source_dir):
    """Run ``late_arrival_report`` on the source tables under ``source_dir``."""
    return late_arrival_report(Sources(spark, source_dir).txn_feed)


def pending_resolution_time_job(spark, source_dir):
    """Run ``pending_resolution_time`` on the source tables under ``source_dir``."""
    return pending_resolution_time(Sources(spark, source_dir).txn_feed)


def latest_transaction_versions_job(spark, source_dir):
    """Run ``latest_transaction_versions`` on the source tables under ``source_dir``."""
    return latest_transaction_versions(Sources(spark, source_dir).txn_feed)


def account_owner_attach_job(spark, source_dir):
    """Run ``account_owner_attach`` on the source tables under ``source_dir``."""
    s = Sources(spark, source_dir)
    return account_owner_attach(s.txn_feed, s.deposit_accounts)


def balance_consistency_check_job(spark, source_dir):
    """Run ``balance_consistency_check`` on the source tables under ``source_dir``."""
    return balance_consistency_check(Sources(spark, source_dir).txn_feed)


def account_balance_breaks(feed: DataFrame) -> DataFrame:
    """Ledger continuity: successful transactions whose opening balance differs from the
    closing balance of the account's previous successful transaction (ordered by time, then id)."""
    from bankmart.operators.sequence import previous_value

    txn = E.successful(feed, ["account_id", "transaction_at", "balance_before", "balance_after"])
    txn = txn.where(F.col("transaction_at").isNotNull()).select("transaction_id", "account_id", "transaction_at", "balance_before", "balance_after")
    lagged = previous_value(
        txn, "account_id", ["transaction_at", "transaction_id"], "balance_after", F.date_trunc("hour", "transaction_at"), "expected_balance_before"
    )
    breaks = lagged.where(F.col("expected_balance_before").isNotNull() & F.col("balance_before").isNotNull())
    breaks = breaks.where(F.col("balance_before") != F.col("expected_balance_before"))
    return breaks.select(
        "account_id", "transaction_id", "transaction_at", "expected_balance_before", "balance_before",
        (F.col("balance_before") - F.col("expected_balance_before")).cast("decimal(16,2)").alias("gap"),
    )


def account_balance_breaks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``account_balance_breaks`` on the source tables under ``source_dir``."""
    return account_balance_breaks(Sources(spark, source_dir).txn_feed)
