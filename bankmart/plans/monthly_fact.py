"""The transaction fact, kept up to date by loads that apply only what has newly arrived.

The fact is stored by month of its dates, each month in a folder of its own.  A load
brings feed rows and fraud labels, in any order and with repeats: it works out which
transactions they change and rewrites only the months these are in, both the old and
the new one if a transaction's date moves.  Rewritten months and new labels are
switched at once.  Full loads, recurring loads and streams all go through ``stage_load``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.functions.calendar import date_key
from bankmart.functions.money import as_money
from bankmart.operators.skew import heavy_keys, lookup
from bankmart.operators.upsert import LoadCheckError, assign_keys
from bankmart.plans import entities as E
from bankmart.sources.store import TableStore, checkpointed, list_names, new_version_id

FACT = "fact_transactions"
LABELS = "fraud_labels"
UNDATED = "undated"
#: New labels are added as folders, which are joined into one when they are this many.
LABEL_FOLDERS = 20
LABEL_COLUMNS = ["transaction_id", "is_fraud", "fraud_type", "fraud_score"]
SOURCE_COLUMNS = [
    "account_id", "customer_id", "branch_id", "channel_id", "transaction_date", "amount", "balance_after", "transaction_type", "status",
]


def stamp(at: datetime | None) -> F.Column:
    return F.lit(at or datetime.now()).cast("timestamp_ntz")


def current_for_fact(feed: DataFrame) -> DataFrame:
    """The current versions with the columns the fact needs, materialized once.

    Checks and the fact itself read this table, so the feed is deduplicated a
    single time per load.
    """
    return checkpointed(E.current_transactions(feed, SOURCE_COLUMNS))


def check_fact_dates(current: DataFrame, dim_date: DataFrame) -> None:
    """Raise if a transaction's date is missing from the calendar."""
    dated = current.select(date_key(F.col("transaction_date")).alias("date_key")).where(F.col("date_key").isNotNull())
    if dated.join(dim_date.select("date_key"), "date_key", "left_anti").limit(1).count():
        raise LoadCheckError("fact_transactions: transaction date outside the calendar")


def fact_rows(current: DataFrame, flags: DataFrame, dims: dict[str, DataFrame], extra: Sequence[str] = ()) -> DataFrame:
    """Current transactions (one row per id) with labels attached and natural ids resolved to surrogate keys.

    ``extra`` names further columns of ``current`` to keep.  ``current`` is read several times.
    """
    txn = E.attach_fraud_labels(current, flags)
    heavy = heavy_keys(current, ["account_id", "customer_id"])
    for dim, nat, key in (
        ("dim_accounts", "account_id", "account_key"),
        ("dim_customers", "customer_id", "customer_key"),
        ("dim_branches", "branch_id", "branch_key"),
        ("dim_channels", "channel_id", "channel_key"),
    ):
        txn = lookup(txn, dims[dim].select(nat, key), nat, heavy.get(nat))
    return txn.select(
        "transaction_id", "account_key", "customer_key", "branch_key", "channel_key",
        date_key(F.col("transaction_date")).alias("date_key"),
        "amount", "balance_after", "transaction_type", "status", "is_fraud", "fraud_type", *extra,
    )


def fact_month() -> F.Column:
    """'yyyy-MM' of the row's date_key; rows without a date have a folder of their own."""
    text = F.col("date_key").cast("string")
    return F.coalesce(F.concat(text.substr(1, 4), F.lit("-"), text.substr(5, 2)), F.lit(UNDATED))


def stored_fact(store: TableStore, months: list[str] | None = None) -> DataFrame | None:
    """The fact with the landing time of each row, or only the given months of it; None if there are no such rows yet."""
    stored = store.locations(f"{FACT}/")
    paths = [path for name, path in stored.items() if months is None or name.split("/")[1] in months]
    return store.spark.read.parquet(*paths) if paths else None


def read_fact(store: TableStore) -> DataFrame | None:
    """The fact as reports see it: one row per transaction, each the current version."""
    fact = stored_fact(store)
    return None if fact is None else fact.drop("landed_at")


@dataclass
class Load:
    """What a load is about to publish, and what it does to each transaction that it delivers or relabels."""

    changes: DataFrame
    paths: dict[str, str | None] = field(default_factory=dict)
    marks: dict[str, str] = field(default_factory=dict)


def _add_labels(store: TableStore, flags: DataFrame, load: dict[str, str | None]) -> tuple[DataFrame, DataFrame]:
    """The labels not received before, and all of them: one may come before its transaction or long after it."""
    flags = flags.select(*LABEL_COLUMNS)
    folders = store.locations(f"{LABELS}/")
    known = store.spark.read.parquet(*folders.values()) if folders else None
    fresh = checkpointed(flags.distinct() if known is None else flags.subtract(known))
    every = fresh if known is None else known.unionByName(fresh)
    if fresh.limit(1).count():
        full = len(folders) >= LABEL_FOLDERS
        name = f"{LABELS}/{new_version_id()}"
        load.update(store.stage({name: every if full else fresh}), **({f: None for f in folders} if full else {}))
    return fresh, every


def _stored(store: TableStore, ids: DataFrame) -> DataFrame | None:
    """The stored rows of ``ids``.  Ids and dates are read from every month, whole rows only from those with a match."""
    fact = stored_fact(store)
    if fact is None:
        return None
    months = fact.select("transaction_id", "date_key").join(ids, "transaction_id", "left_semi").select(fact_month()).distinct().collect()
    found = stored_fact(store, [m[0] for m in months]) if months else fact.limit(0)
    return found.join(ids, "transaction_id", "left_semi")


def stage_load(
    store: TableStore, feed: DataFrame, flags: DataFrame, dims: dict[str, DataFrame], at: datetime | None = None, current: DataFrame | None = None
) -> Load:
    """Write what new feed rows and labels change in the fact, for the caller to publish.

    The version that landed last wins, whichever load brings it.  Surrogate keys and
    ``created_at`` of known transactions never change.  ``changes`` has one row per transaction
    that the load delivers or relabels: its ``fact_month``, and whether it is ``inserted``,
    ``delivered`` (in the feed rows) and ``changed``.  ``current`` may hold the feed's current
    versions with their dates checked already.
    """
    if current is None:
        current = current_for_fact(feed)
        check_fact_dates(current, dims["dim_date"])
    paths: dict[str, str | None] = {}
    fresh, labels = _add_labels(store, flags, paths)
    new = fact_rows(current, labels, dims, ["landed_at"])
    values = [c for c in new.columns if c != "transaction_id"]
    new = new.select("transaction_id", F.struct(*values).alias("_new"))
    old = _stored(store, current.select("transaction_id").union(fresh.select("transaction_id")).distinct())
    if old is None:
        both = new.select(
            "transaction_id", F.lit(None).cast("long").alias("transaction_key"), F.lit(None).cast("timestamp_ntz").alias("created_at"),
            "_new", F.when(F.lit(False), F.col("_new")).alias("_old"), F.col("_new").alias("_now"),
        )
    else:
        old = old.withColumn("_old", F.struct(*values)).drop("is_fraud", "fraud_type")
        old = E.attach_fraud_labels(old, labels).select("transaction_id", "transaction_key", "created_at", "_old", F.struct(*values).alias("_labelled"))
        newer = F.col("_old").isNull() | (F.col("_new.landed_at") >= F.col("_old.landed_at"))
        both = old.join(new, "transaction_id", "full_outer").withColumn("_now", F.when(newer, F.col("_new")).otherwise(F.col("_labelled")))
    changes = checkpointed(both.select(
        "transaction_id", "transaction_key", "created_at", "_now.*",
        F.when(F.col("_old").isNotNull(), F.struct(F.col("_old.date_key").alias("date_key"))).alias("_was"),
        F.col("_old").isNull().alias("inserted"), F.col("_new").isNotNull().alias("delivered"),
        (~F.col("_now").eqNullSafe(F.col("_old"))).alias("changed"),
    ).withColumn("fact_month", fact_month()))
    changed = changes.where("changed")
    was = changed.where("_was IS NOT NULL").select(F.col("_was.date_key").alias("date_key")).select(fact_month())
    months = [m[0] for m in changed.select("fact_month").union(was).distinct().collect()]
    load = Load(changes.select("transaction_id", "fact_month", "inserted", "delivered", "changed"), paths)
    if months:
        _rewrite(store, changed, months, ["transaction_key", "transaction_id", *values, "created_at"], at, load)
    return load


def _rewrite(store: TableStore, changed: DataFrame, months: list[str], columns: list[str], at: datetime | None, load: Load) -> None:
    """Write the given months anew with the changed rows in place."""
    last_key = int(store.mark(FACT) or 0)
    fresh = changed.where("inserted").drop("transaction_key").withColumn("created_at", stamp(at))
    rows = changed.where("NOT inserted").select(*columns).unionByName(assign_keys(fresh, "transaction_key", last_key).select(*columns))
    load.marks[FACT] = str(last_key + fresh.count())
    kept = stored_fact(store, months)
    if kept is not None:
        rows = rows.unionByName(kept.join(changed.select("transaction_id"), "transaction_id", "left_anti").select(*columns))
    # by ranges, so that a month is written by few tasks and a large one still by several
    rows = rows.withColumn("fact_month", fact_month()).repartitionByRange("fact_month", "transaction_id")
    folder = store.stage({FACT: rows}, partition_by={FACT: ["fact_month"]})[FACT]
    written = set(list_names(store.spark, folder))
    load.paths.update({f"{FACT}/{m}": f"{folder}/fact_month={m}" if f"fact_month={m}" in written else None for m in months})


def apply_load(
    store: TableStore, feed: DataFrame, flags: DataFrame, dims: dict[str, DataFrame], at: datetime | None = None, marks: dict[str, str] | None = None
) -> DataFrame:
    """Apply new feed rows and labels to the fact in ``store`` and return the load's changes (see ``stage_load``).

    ``marks`` are set together with the new rows, for a caller that must know later what was applied.
    """
    load = stage_load(store, feed, flags, dims, at)
    store.publish(load.paths, {**load.marks, **(marks or {})})
    return load.changes


def load_report(fact: DataFrame, changes: DataFrame) -> DataFrame:
    """Per month of the fact: its rows, frauds and value, and how many transactions the load brought, new or again."""
    state = fact.groupBy(fact_month().alias("fact_month")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count(F.when(F.col("is_fraud"), 1)).alias("fraud_count"), as_money(F.sum("amount")).alias("total_value")
    )
    brought = changes.where("delivered").groupBy("fact_month").agg(
        F.count(F.when(F.col("inserted"), 1)).alias("inserted_count"), F.count(F.when(~F.col("inserted"), 1)).alias("updated_count")
    )
    out = state.join(brought, "fact_month", "left").fillna(0, ["inserted_count", "updated_count"])
    return out.select(
        F.nullif("fact_month", F.lit(UNDATED)).alias("fact_month"), "row_count", "inserted_count", "updated_count", "fraud_count", "total_value"
    )
