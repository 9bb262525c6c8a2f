"""The banking star schema: calendar, five dimensions and the transaction fact.

Loads are SCD type 1 upserts on natural keys with stable surrogate keys
(see ``bankmart.operators.upsert``).  ``load_star`` validates every table
before anything is written, stages what changes in new folders and then
switches it in one step, so a failed check or a crash never leaves a
half-loaded schema, and rerunning on the same input gives the same keys.
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bankmart.functions.calendar import date_key, day_name, iso_week, iso_weekday, month_name
from bankmart.operators.upsert import check_unique_keys, insert_missing, upsert
from bankmart.operators.versions import conform
from bankmart.plans import entities as E
from bankmart.plans.monthly_fact import FACT, check_fact_dates, current_for_fact, read_fact, stage_load, stamp
from bankmart.sources.catalog import SCHEMAS, Sources
from bankmart.sources.csv import take_in_csv
from bankmart.sources.store import TableStore, checkpointed, source_tag, workspace

CALENDAR_START = date(2023, 1, 1)
CALENDAR_END = date(2025, 12, 31)
STAR_TABLES = ("dim_date", "dim_customers", "dim_accounts", "dim_branches", "dim_channels", FACT)


def build_calendar(spark: SparkSession, start: date, end: date, holidays: DataFrame | None = None) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive with ISO weeks and Indonesian names."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("full_date"))
    if holidays is not None:
        # at most one row per day of the span, so the broadcast side is bounded by the calendar itself
        hol = holidays.select(F.col("holiday_date").alias("full_date")).where(F.col("full_date").between(start, end))
        hol = hol.distinct().withColumn("_hol", F.lit(True))
        days = days.join(F.broadcast(hol), "full_date", "left")
    else:
        days = days.withColumn("_hol", F.lit(None).cast("boolean"))
    d = F.col("full_date")
    wd = iso_weekday(d)
    return days.select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        month_name(F.month(d)).alias("month_name"),
        iso_week(d).alias("week_of_year"),
        F.dayofmonth(d).alias("day_of_month"),
        wd.alias("day_of_week"),
        day_name(wd).alias("day_name"),
        (wd >= 6).alias("is_weekend"),
        F.coalesce(F.col("_hol"), F.lit(False)).alias("is_holiday"),
    )


def load_dim_date(target: DataFrame | None, calendar: DataFrame) -> DataFrame:
    """Add days that are new; a day already present never changes."""
    check_unique_keys(calendar, ["full_date"], "date")
    return insert_missing(target, calendar, ["full_date"])


def load_dimension(target: DataFrame | None, rows: DataFrame, key: str, key_col: str, at: datetime | None) -> DataFrame:
    """Upsert ``rows`` into a dimension on its natural ``key``."""
    # materialized once: the key check and the upsert read the same deduplicated rows
    rows = checkpointed(rows)
    check_unique_keys(rows, [key], key_col.replace("_key", ""))
    return upsert(target.drop("updated_at") if target is not None else None, rows, [key], key_col).withColumn("updated_at", stamp(at))


def customer_rows(holders: DataFrame) -> DataFrame:
    return E.customers(holders).select("customer_id", "full_name", "segment", "city", "job_segment")


def account_rows(deposit_accounts: DataFrame) -> DataFrame:
    return E.accounts(deposit_accounts).select("account_id", "customer_id", "account_type", "product_name", "status")


def branch_rows(branch_offices: DataFrame) -> DataFrame:
    return E.branches(branch_offices).select("branch_id", "branch_name", "region")


def channel_rows(service_channels: DataFrame) -> DataFrame:
    return E.channels(service_channels).select("channel_id", "channel_name", "is_digital")


# Each dimension's source table, the rows taken from it, and its natural and surrogate keys.
DIMENSIONS = {
    "dim_customers": ("account_holders", customer_rows, "customer_id", "customer_key"),
    "dim_accounts": ("deposit_accounts", account_rows, "account_id", "account_key"),
    "dim_branches": ("branch_offices", branch_rows, "branch_id", "branch_key"),
    "dim_channels": ("service_channels", channel_rows, "channel_id", "channel_key"),
}


def load_dim_customers(target: DataFrame | None, holders: DataFrame, at: datetime | None = None) -> DataFrame:
    return load_dimension(target, customer_rows(holders), "customer_id", "customer_key", at)


@dataclass
class StarSources:
    """The delivered tables, narrowed to their declared columns and types.

    The calendar comes ready-made in ``calendar`` or is built with ``public_holidays``.
    """

    txn_feed: DataFrame
    account_holders: DataFrame
    deposit_accounts: DataFrame
    branch_offices: DataFrame
    service_channels: DataFrame
    fraud_flags: DataFrame
    public_holidays: DataFrame | None = None
    calendar: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "StarSources":
        s = Sources(spark, source_dir)
        names = [f.name for f in fields(cls) if f.name != "calendar"]
        return cls(**{n: conform(s.table(n), StructType.fromDDL(SCHEMAS[n])) for n in names})

    @classmethod
    def read_csv(cls, spark: SparkSession, folder: str) -> "StarSources":
        """The tables from ``<folder>/<table>.csv`` and the calendar from ``calendar_dimension.csv``.

        A missing file, a wrong header or a value that does not fit its type raises here, before a load can write.
        """
        files = {f.name: f.name for f in fields(cls) if f.name not in ("public_holidays", "calendar")} | {"calendar": "calendar_dimension"}
        return cls(**{name: take_in_csv(spark, f"{folder}/{file}.csv", StructType.fromDDL(SCHEMAS[file])) for name, file in files.items()})

    def days(self, spark: SparkSession, start: date, end: date) -> DataFrame:
        """The calendar, from ``start`` to ``end`` if it has to be built."""
        return self.calendar if self.calendar is not None else build_calendar(spark, start, end, self.public_holidays)


def load_dimensions(spark: SparkSession, src: StarSources, at: datetime | None = None) -> dict[str, DataFrame]:
    """The calendar and the four other dimensions of a new star."""
    dims = {name: load_dimension(None, rows(getattr(src, source)), key, key_col, at) for name, (source, rows, key, key_col) in DIMENSIONS.items()}
    return {"dim_date": load_dim_date(None, src.days(spark, CALENDAR_START, CALENDAR_END)), **dims}


def table_digest(rows: DataFrame) -> str:
    """Equal for tables with the same rows in any order: their number and a sum of row hashes, NULLs included."""
    parts = [x for c in rows.columns for x in (F.col(c).isNull(), F.col(c))]
    found = rows.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*parts)), F.sum(F.xxhash64(F.lit(1), *parts).cast("decimal(38,0)"))).first()
    return ":".join(map(str, found))


def read_star(store: TableStore) -> dict[str, DataFrame]:
    """The six tables of a loaded star."""
    return {t: read_fact(store) if t == FACT else store.read(t) for t in STAR_TABLES}


def load_star(
    spark: SparkSession, src: StarSources, store: TableStore, at: datetime | None = None, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> dict[str, DataFrame]:
    """Load the six star tables on top of the current ones in ``store`` and switch them at once.

    ``start`` and ``end`` bound the calendar; a transaction dated outside it stops the load.

    Every check runs before the first folder is written.  Dimensions are written and read
    back, so the fact resolves keys against exactly what was written.  A dimension whose
    source rows are those of the load before stays as it is, and of the fact only months
    with a change are rewritten.  Erased customers stay erased (``bankmart.plans.privacy``).
    Nothing becomes visible until the final pointer switch.
    """
    at = at or datetime.now()
    dims, changed, marks = {}, {}, {}
    tables = {name: (rows(getattr(src, source)), key, key_col) for name, (source, rows, key, key_col) in DIMENSIONS.items()}
    customers, *keys = tables["dim_customers"]
    tables["dim_customers"] = (E.without_erased(customers, store.read(E.ERASED)), *keys)
    for name, (rows, key, key_col) in {"dim_date": (src.days(spark, start, end), "full_date", None), **tables}.items():
        rows = checkpointed(rows)
        digest, dims[name] = table_digest(rows), store.read(name)
        if dims[name] is None or store.mark(name) != digest:
            marks[name] = digest
            changed[name] = load_dimension(dims[name], rows, key, key_col, at) if key_col else load_dim_date(dims[name], rows)
            dims[name] = changed[name]
    current = current_for_fact(src.txn_feed)
    check_fact_dates(current, dims["dim_date"])
    paths = store.stage(changed)
    dims |= {name: spark.read.parquet(path) for name, path in paths.items()}
    load = stage_load(store, src.txn_feed, src.fraud_flags, dims, at, current)
    store.publish({**paths, **load.paths}, {**marks, **load.marks})
    return read_star(store)


# Each dimension's key in the fact and the columns that describe a transaction.
FACT_DIMENSIONS = {
    "dim_date": ("date_key", ["full_date"]),
    "dim_customers": ("customer_key", ["customer_id", "full_name", "segment", "city"]),
    "dim_accounts": ("account_key", ["account_id", "account_type", "product_name"]),
    "dim_branches": ("branch_key", ["branch_id", "branch_name", "region"]),
    "dim_channels": ("channel_key", ["channel_id", "channel_name", "is_digital"]),
}


def fact_with_dimensions(star: dict[str, DataFrame]) -> DataFrame:
    """Every row of the fact with the values of the dimension rows its keys point to (NULL where a key is NULL)."""
    txn = star["fact_transactions"]
    for dim, (key, columns) in FACT_DIMENSIONS.items():
        txn = txn.join(star[dim].select(key, *columns), key, "left")
    described = [c for _, columns in FACT_DIMENSIONS.values() for c in columns]
    return txn.select("transaction_id", *described, "transaction_type", "status", "amount", "balance_after", "is_fraud", "fraud_type")


def star_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per star table with its row count."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count") for t, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def star_store(spark: SparkSession, source_dir: str) -> TableStore:
    """The star schema loaded from ``source_dir`` (one warehouse per source set)."""
    return TableStore(spark, workspace(spark, f"star/{source_tag(source_dir)}"))


def star_schema_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the day's sources into the star schema; returns the row count of each table."""
    tables = load_star(spark, StarSources.read(spark, source_dir), star_store(spark, source_dir))
    return star_counts(tables)


def calendar_dimension_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``calendar_dimension`` on the source tables under ``source_dir``."""
    return build_calendar(spark, CALENDAR_START, CALENDAR_END, Sources(spark, source_dir).public_holidays)


def _dim_job(name: str):
    source, rows, key, key_col = DIMENSIONS[name]

    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        store = TableStore(spark, workspace(spark, f"dims/{source_tag(source_dir)}"))
        store.write({name: load_dimension(store.read(name), rows(Sources(spark, source_dir).table(source)), key, key_col, None)})
        return store.read(name)

    job.__name__ = f"load_{name}_job"
    job.__doc__ = f"Upsert {source} into {name} on top of the current {name} and return it."
    return job


load_dim_customers_job = _dim_job("dim_customers")
load_dim_accounts_job = _dim_job("dim_accounts")
load_dim_branches_job = _dim_job("dim_branches")
load_dim_channels_job = _dim_job("dim_channels")


def load_fact_transactions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load dimensions and the fact for the sources and return the fact."""
    return load_star(spark, StarSources.read(spark, source_dir), star_store(spark, source_dir))[FACT]
