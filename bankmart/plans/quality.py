"""Checks that run before a load, each returning the offending rows.

Parquet tables cannot declare primary keys, foreign keys or column lengths,
so each rule is a query.  Profiling turns every cell into a (column, value)
row and aggregates, which Spark combines on the map side: frequent values
such as a status code collapse early instead of being shuffled row by row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DateType, DecimalType, IntegralType, StringType, TimestampNTZType, TimestampType

from bankmart.functions.codes import account_no, customer_code, transaction_code
from bankmart.functions.coerce import strict_date
from bankmart.plans import entities as E
from bankmart.sources.catalog import SOURCE_TABLES, Sources

# Natural keys checked for uniqueness, per source table.
NATURAL_KEYS = {
    "txn_feed": "transaction_id",
    "account_holders": "customer_id",
    "deposit_accounts": "account_id",
    "branch_offices": "branch_id",
    "service_channels": "channel_id",
    "fraud_flags": "transaction_id",
}

# Foreign references checked before the star load: (child table, column, parent table, column).
REFERENCES = [
    ("txn_feed", "account_id", "deposit_accounts", "account_id"),
    ("txn_feed", "customer_id", "account_holders", "customer_id"),
    ("txn_feed", "branch_id", "branch_offices", "branch_id"),
    ("txn_feed", "channel_id", "service_channels", "channel_id"),
    ("deposit_accounts", "customer_id", "account_holders", "customer_id"),
    ("deposit_accounts", "branch_id", "branch_offices", "branch_id"),
    ("account_holders", "branch_id", "branch_offices", "branch_id"),
    ("fraud_flags", "transaction_id", "txn_feed", "transaction_id"),
]

# Declared column lengths (characters) of the load targets.
LENGTH_LIMITS = {
    "txn_feed": {"transaction_code": 50, "transaction_type": 50, "status": 20, "reference_no": 50},
    "account_holders": {
        "customer_code": 20, "full_name": 150, "gender": 5, "birth_date": 20, "email": 150, "phone": 20, "segment": 20,
        "job_segment": 100, "city": 100, "province": 100, "registration_date": 20, "is_active": 10,
    },
}
# Text columns that must hold a valid yyyy-MM-dd date.
DATE_TEXT_COLUMNS = {"account_holders": ["birth_date", "registration_date"]}

# Coded text columns whose raw values are audited.
CODED_COLUMNS = {
    "txn_feed": ["status", "transaction_type"],
    "account_holders": ["gender", "segment", "is_active"],
    "deposit_accounts": ["account_type", "status", "currency"],
    "churn_records": ["Geography", "Gender"],
    "txn_raw_feed": ["TransactionType", "Channel"],
}


def duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Non-NULL keys found in two or more rows, with the number of distinct whole rows.

    Repeated keys are found with a cheap count first; only their rows go through
    the distinct-row count, so unique keys (nearly all of them) never do.
    """
    rows = df.where(F.col(key).isNotNull())
    repeated = rows.groupBy(key).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)
    whole = F.struct(*[F.col(c) for c in df.columns])
    versions = rows.join(repeated.select(key), key, "left_semi").groupBy(key).agg(F.countDistinct(whole).alias("version_count"))
    return repeated.join(versions, key).select(
        F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_value"), "row_count", "version_count"
    )


def orphan_keys(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, label: str) -> DataFrame:
    """Non-NULL child values with no parent row, counted per value."""
    counts = child.where(F.col(child_col).isNotNull()).groupBy(F.col(child_col).alias("_k")).agg(F.count(F.lit(1)).alias("row_count"))
    parents = parent.select(F.col(parent_col).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return counts.join(parents, "_k", "left_anti").select(
        F.lit(label).alias("child_column"), F.col("_k").cast("string").alias("key_value"), "row_count"
    )


def duplicate_key_check(sources: Sources) -> DataFrame:
    parts = [duplicate_keys(sources.table(t), t, k) for t, k in NATURAL_KEYS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_key_check(sources: Sources) -> DataFrame:
    parts = [orphan_keys(sources.table(ct), cc, sources.table(pt), pc, f"{ct}.{cc}") for ct, cc, pt, pc in REFERENCES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def type_violations(df: DataFrame, table: str, lengths: dict[str, int], date_columns: list[str]) -> DataFrame:
    """Per column and rule, the rows that break a declared length or date type (one scan)."""
    checks = []
    for c, n in lengths.items():
        checks.append((c, "too_long", F.length(F.col(c)) > n))
    for c in date_columns:
        checks.append((c, "bad_date", F.col(c).isNotNull() & strict_date(F.col(c)).isNull()))
    sums = df.agg(*[F.count(F.when(cond, 1)).alias(f"_{i}") for i, (_, _, cond) in enumerate(checks)])
    rows = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(v).alias("violation"), F.col(f"_{i}").alias("row_count")) for i, (c, v, _) in enumerate(checks)])
    )
    return sums.select(rows.alias("r")).select(F.lit(table).alias("table_name"), "r.*").where(F.col("row_count") > 0)


def type_violation_scan(sources: Sources) -> DataFrame:
    parts = [type_violations(sources.table(t), t, lim, DATE_TEXT_COLUMNS.get(t, [])) for t, lim in LENGTH_LIMITS.items()]
    return parts[0].unionByName(parts[1])


def business_code_check(sources: Sources) -> DataFrame:
    """Codes that differ from the house format of their numeric id."""
    specs = [
        ("txn_feed", "transaction_id", "transaction_code", transaction_code),
        ("account_holders", "customer_id", "customer_code", customer_code),
        ("deposit_accounts", "account_id", "account_no", account_no),
    ]
    out = None
    for table, id_col, code_col, fmt in specs:
        df = sources.table(table).where(F.col(id_col).isNotNull())
        df = df.select(
            F.lit(table).alias("table_name"),
            F.col(id_col).cast("string").alias("key_value"),
            F.col(code_col).alias("code_value"),
            fmt(F.col(id_col)).alias("expected_code"),
        ).where(~F.col("code_value").eqNullSafe(F.col("expected_code")))
        df = df.dropDuplicates(["table_name", "key_value", "code_value"])
        out = df if out is None else out.unionByName(df)
    return out


def _value_type(kind: DataType) -> str:
    """The type in which the profile tells values apart: a short one of fixed width where that loses nothing, else text."""
    if isinstance(kind, (IntegralType, BooleanType)):
        return "bigint"
    if isinstance(kind, DecimalType) and kind.precision <= 18:
        return f"decimal(18,{kind.scale})"
    if isinstance(kind, (DateType, TimestampType, TimestampNTZType)):
        return kind.simpleString()
    return "string"


def _cells(df: DataFrame, columns: list[tuple[int, str]], value_type: str) -> DataFrame:
    """A row for each cell of the numbered ``columns``: ``number, value``."""
    cell = F.explode(F.array(*[F.struct(F.lit(n).alias("number"), F.col(c).cast(value_type).alias("value")) for n, c in columns]))
    return df.select(cell.alias("cell")).select("cell.*")


def profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, distinct non-NULL values and blank strings for every column of every table.

    Columns of one type, from all tables, go through one aggregation on (column, value), so
    that numbers and dates are shuffled in a few bytes; each column is read once.  The
    column list itself comes from the schemas, so an empty table still shows.
    """
    fields = [(t, f) for t, df in tables.items() for f in df.schema.fields]
    by_type: dict[str, dict[str, list[tuple[int, str]]]] = {}
    for n, (t, f) in enumerate(fields):
        by_type.setdefault(_value_type(f.dataType), {}).setdefault(t, []).append((n, f.name))
    parts = []
    for value_type, columns in by_type.items():
        cells = reduce(DataFrame.unionByName, [_cells(tables[t], c, value_type) for t, c in columns.items()])
        per_value = cells.groupBy("number", "value").agg(F.count(F.lit(1)).alias("n"))
        blank = F.col("value").rlike(r"^\s*$") if value_type == "string" else F.lit(False)
        parts.append(per_value.groupBy("number").agg(
            F.sum("n").alias("row_count"),
            F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.sum(F.when(blank, F.col("n"))).alias("empty_count"),
        ))
    spark = next(iter(tables.values())).sparkSession
    names = spark.createDataFrame(
        [(n, t, f.name, isinstance(f.dataType, StringType)) for n, (t, f) in enumerate(fields)],
        "number int, table_name string, column_name string, is_text boolean",
    )
    j = names.join(reduce(DataFrame.unionByName, parts), "number", "left").withColumn("empty_count", F.when(F.col("is_text"), F.col("empty_count")))
    return j.select(
        "table_name",
        "column_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("row_count", "null_count", "distinct_count", "empty_count")],
    )


def data_quality_scorecard(sources: Sources, tables=SOURCE_TABLES) -> DataFrame:
    return profile({t: sources.table(t) for t in tables})


def categorical_value_audit(sources: Sources, columns: dict[str, list[str]] = CODED_COLUMNS) -> DataFrame:
    """Every distinct raw value of the coded columns with its frequency and normalized form."""
    out = None
    for table, cols in columns.items():
        df = sources.table(table)
        cells = df.select(
            F.explode(F.array(*[F.struct(F.lit(f"{table}.{c}").alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("cell")
        ).select("cell.*")
        g = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
        out = g if out is None else out.unionByName(g)
    normalized = F.upper(F.regexp_replace(F.col("value"), r"^\s+|\s+$", ""))
    return out.withColumn("normalized", normalized)


def customer_attribute_conflicts(holders: DataFrame) -> DataFrame:
    """Customers delivered in two or more distinct versions, with the columns that disagree."""
    rows = holders.where(F.col("customer_id").isNotNull()).dropDuplicates()
    others = [c for c in holders.columns if c != "customer_id"]
    aggs = [F.count(F.lit(1)).alias("version_count")]
    for i, c in enumerate(others):
        aggs += [F.min(c).alias(f"_mn{i}"), F.max(c).alias(f"_mx{i}"), F.count(c).alias(f"_c{i}")]
    g = rows.groupBy("customer_id").agg(*aggs).where(F.col("version_count") >= 2)
    differs = [
        F.when((F.col(f"_mn{i}") != F.col(f"_mx{i}")) | ((F.col(f"_c{i}") > 0) & (F.col(f"_c{i}") < F.col("version_count"))), F.lit(c))
        for i, c in enumerate(others)
    ]
    return g.select("customer_id", "version_count", F.array_compact(F.array(*differs)).alias("differing_columns"))


def account_lifecycle_violations(deposit_accounts: DataFrame, feed: DataFrame) -> DataFrame:
    """Accounts whose status, dates and successful transactions contradict each other."""
    acc = E.accounts(deposit_accounts).select("account_id", "status", "open_date", "close_date")
    per_day = E.successful(feed, ["account_id"], dated=True).groupBy("account_id", "transaction_date").agg(F.count(F.lit(1)).alias("n"))
    j = per_day.join(acc.select("account_id", "open_date", "close_date"), "account_id")
    activity = j.groupBy("account_id").agg(
        F.sum(F.when(F.col("transaction_date") > F.col("close_date"), F.col("n"))).alias("after"),
        F.sum(F.when(F.col("transaction_date") < F.col("open_date"), F.col("n"))).alias("before"),
    )
    a = acc.join(activity, "account_id", "left")
    zero = F.lit(0).cast("long")
    flags = F.array(
        F.when((F.col("status") == "CLOSED") & F.col("close_date").isNull(), F.struct(F.lit("closed_without_date").alias("violation"), zero.alias("txn_count"))),
        F.when(F.col("close_date") < F.col("open_date"), F.struct(F.lit("close_before_open").alias("violation"), zero.alias("txn_count"))),
        F.when(~F.col("status").eqNullSafe("CLOSED") & F.col("close_date").isNotNull(), F.struct(F.lit("date_on_open_account").alias("violation"), zero.alias("txn_count"))),
        F.when(F.col("after") > 0, F.struct(F.lit("activity_after_close").alias("violation"), F.col("after").cast("long").alias("txn_count"))),
        F.when(F.col("before") > 0, F.struct(F.lit("activity_before_open").alias("violation"), F.col("before").cast("long").alias("txn_count"))),
    )
    return a.select("account_id", F.explode(F.array_compact(flags)).alias("v")).select("account_id", "v.violation", "v.txn_count")


def duplicate_key_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``duplicate_key_check`` on the source tables under ``source_dir``."""
    return duplicate_key_check(Sources(spark, source_dir))


def orphan_key_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``orphan_key_check`` on the source tables under ``source_dir``."""
    return orphan_key_check(Sources(spark, source_dir))


def type_violation_scan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``type_violation_scan`` on the source tables under ``source_dir``."""
    return type_violation_scan(Sources(spark, source_dir))


def business_code_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``business_code_check`` on the source tables under ``source_dir``."""
    return business_code_check(Sources(spark, source_dir))


def data_quality_scorecard_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``data_quality_scorecard`` on the source tables under ``source_dir``."""
    return data_quality_scorecard(Sources(spark, source_dir))


def categorical_value_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``categorical_value_audit`` on the source tables under ``source_dir``."""
    return categorical_value_audit(Sources(spark, source_dir))


def customer_attribute_conflicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``customer_attribute_conflicts`` on the source tables under ``source_dir``."""
    return customer_attribute_conflicts(Sources(spark, source_dir).account_holders)


def account_lifecycle_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``account_lifecycle_violations`` on the source tables under ``source_dir``."""
    s = Sources(spark, source_dir)
    return account_lifecycle_violations(s.deposit_accounts, s.txn_feed)
