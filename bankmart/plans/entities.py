"""The cleaned business entities every report starts from.

* Current transactions: the feed delivers several versions of a transaction;
  the one that landed last is current.
* Customers: the extract repeats customer ids; the row that sorts first on
  its other columns (table order, ascending, NULLs last) is kept.
* Accounts, branches, channels: repeated keys are exact copies, kept once.
* Fraud labels: any confirmed label makes a transaction fraud.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.operators.versions import distinct_by_key, first_by_columns, latest_per_key

# Transaction types that take money out of the account; every other non-NULL type brings money in.
OUTFLOW_TYPES = ["DEBIT", "TRANSFER_OUT", "TARIK_TUNAI", "PEMBAYARAN"]

#: The table that names the erased customers, by id alone.
ERASED = "erased_customers"
#: Columns of the customer dimension that identify a person.
PERSONAL = ["full_name", "city", "job_segment"]

SUCCESS = "SUCCESS"
FAILED = "FAILED"
PENDING = "PENDING"


def current_transactions(feed: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per transaction_id: the version with the latest landed_at.

    Pass ``columns`` to carry only what the caller needs through the shuffle.  Rows
    without a ``landed_at`` column are current already (the loaded fact, or the result
    of an earlier call) and are only narrowed to ``columns``.
    """
    if "landed_at" not in feed.columns:
        return feed if columns is None else feed.select(*dict.fromkeys(["transaction_id", *columns]))
    return latest_per_key(feed, "transaction_id", "landed_at", columns)


def is_success(status: Column | str = "status") -> Column:
    """Status equal to SUCCESS exactly (case and spaces matter)."""
    return F.col(status) == SUCCESS if isinstance(status, str) else status == SUCCESS


def successful(feed: DataFrame, columns: Sequence[str], dated: bool = False) -> DataFrame:
    """Current transactions whose status is exactly SUCCESS (optionally with a date)."""
    wanted = list(dict.fromkeys([*columns, *(["transaction_date"] if dated else [])]))
    # a flag in place of the text keeps the rows of most reports at a fixed width
    carried = ["_success", *[c for c in wanted if c != "status"]]
    cur = current_transactions(feed.withColumn("_success", is_success()), carried).where("_success").drop("_success").withColumn("status", F.lit(SUCCESS))
    if dated:
        cur = cur.where(F.col("transaction_date").isNotNull())
    return cur


def is_outflow(kind: Column) -> Column:
    return kind.isin(*OUTFLOW_TYPES)


def is_inflow(kind: Column) -> Column:
    return kind.isNotNull() & ~kind.isin(*OUTFLOW_TYPES)


def balance_after(before: Column, amount: Column, kind: Column) -> Column:
    """The closing balance one transaction implies: outflows subtract, other types add."""
    return F.when(is_outflow(kind), before - amount).otherwise(before + amount)


def customers(holders: DataFrame) -> DataFrame:
    """One row per non-NULL customer_id."""
    return first_by_columns(holders.where(F.col("customer_id").isNotNull()), ["customer_id"])


def without_erased(customers: DataFrame, erased: DataFrame | None) -> DataFrame:
    """``customers`` with the personal columns of the ``erased`` ones set to NULL."""
    if erased is None:
        return customers
    marked = customers.join(erased.select("customer_id", F.lit(True).alias("_erased")), "customer_id", "left")
    return marked.select(*[F.when(F.col("_erased").isNull(), F.col(c)).alias(c) if c in PERSONAL else c for c in customers.columns])


def accounts(deposit_accounts: DataFrame) -> DataFrame:
    return distinct_by_key(deposit_accounts, ["account_id"])


def branches(branch_offices: DataFrame) -> DataFrame:
    return distinct_by_key(branch_offices.where(F.col("branch_id").isNotNull()), ["branch_id"])


def channels(service_channels: DataFrame) -> DataFrame:
    return distinct_by_key(service_channels.where(F.col("channel_id").isNotNull()), ["channel_id"])


def fraud_labels(flags: DataFrame) -> DataFrame:
    """Per labelled transaction: is_fraud (any true label), fraud_type (smallest
    non-NULL type among true labels) and max_fraud_score (among true labels)."""
    return flags.groupBy("transaction_id").agg(
        F.coalesce(F.bool_or("is_fraud"), F.lit(False)).alias("is_fraud"),
        F.min(F.when(F.col("is_fraud"), F.col("fraud_type"))).alias("fraud_type"),
        F.max(F.when(F.col("is_fraud"), F.col("fraud_score"))).alias("max_fraud_score"),
    )


def attach_fraud_labels(txn: DataFrame, flags: DataFrame) -> DataFrame:
    """Left-join labels onto transactions; an unlabelled transaction is not fraud."""
    labels = fraud_labels(flags)
    out = txn.join(labels, "transaction_id", "left")
    return out.withColumn("is_fraud", F.coalesce(F.col("is_fraud"), F.lit(False)))
