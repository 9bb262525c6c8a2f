"""Monthly account statements, stored so that each month can be read or replaced alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.functions.money import as_money, zero_money
from bankmart.plans import entities as E
from bankmart.sources.catalog import Sources
from bankmart.sources.store import TableStore, checkpointed, source_tag, workspace

STATEMENTS = "statements"
LINE = ["transaction_id", "transaction_at", "transaction_type", "amount", "balance_after"]


def successful_lines(feed: DataFrame) -> DataFrame:
    """Current successful transactions with what a statement shows of them."""
    return E.successful(feed, ["account_id", "balance_before", *LINE[1:]]).drop("status")


def account_statements(lines: DataFrame, deposit_accounts: DataFrame, holders: DataFrame) -> DataFrame:
    """One row per account and month with a line: owner, balances, totals and all lines in order.

    Lines are gathered by account and month before accounts are joined, so a busy account
    is spread over its months.
    """
    kind, amount = F.col("transaction_type"), F.col("amount")
    total = lambda side: as_money(F.coalesce(F.sum(F.when(side(kind), amount)), zero_money()))
    ordered = F.array_sort(F.collect_list(F.struct("transaction_at", "transaction_id", "transaction_type", "amount", "balance_after", "balance_before")))
    months = lines.where(F.col("transaction_at").isNotNull()).groupBy("account_id", F.date_format("transaction_at", "yyyy-MM").alias("statement_month")).agg(
        total(E.is_inflow).alias("total_in"), total(E.is_outflow).alias("total_out"), ordered.alias("_lines")
    )
    owners = E.customers(holders).select("customer_id", F.col("full_name").alias("owner_name"))
    accounts = E.accounts(deposit_accounts).select("account_id", "currency", "customer_id").join(owners, "customer_id", "left")
    return months.join(accounts, "account_id").select(
        "account_id", "statement_month", "owner_name", "currency", F.col("_lines")[0]["balance_before"].alias("opening_balance"),
        F.element_at("_lines", -1)["balance_after"].alias("closing_balance"), "total_in", "total_out",
        F.transform("_lines", lambda x: F.struct(*[x[c].alias(c) for c in LINE])).alias("lines"),
    )


def without_statement(lines: DataFrame, deposit_accounts: DataFrame) -> DataFrame:
    """Successful transactions that have no time or whose account is unknown."""
    known = deposit_accounts.select("account_id", F.lit(True).alias("_known")).distinct()
    return lines.join(known, "account_id", "left").where("transaction_at IS NULL OR _known IS NULL").drop("_known")


def write_statements(store: TableStore, statements: DataFrame, apart: DataFrame) -> None:
    """Replace the statements of every month that ``statements`` holds, and the transactions set apart."""
    placed = checkpointed(statements)
    months = [m[0] for m in placed.select("statement_month").distinct().collect()]
    by_month = placed.withColumn("month", F.col("statement_month")).repartitionByRange("month", "account_id")
    paths = store.stage({STATEMENTS: by_month, "without_statement": apart}, partition_by={STATEMENTS: ["month"]})
    folder = paths.pop(STATEMENTS)
    store.publish({**paths, **{f"{STATEMENTS}/{m}": f"{folder}/month={m}" for m in months}})


def read_statements(store: TableStore, month: str | None = None) -> DataFrame | None:
    """All statements, or those of one month ('yyyy-MM')."""
    paths = store.locations(f"{STATEMENTS}/{month or ''}").values()
    return store.spark.read.parquet(*paths) if paths else None


def account_statements_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the statements of all months and return them."""
    s = Sources(spark, source_dir)
    store = TableStore(spark, workspace(spark, f"statements/{source_tag(source_dir)}"))
    lines = checkpointed(successful_lines(s.txn_feed))
    statements = account_statements(lines, s.deposit_accounts, s.account_holders)
    write_statements(store, statements, without_statement(lines, s.deposit_accounts))
    return read_statements(store)
