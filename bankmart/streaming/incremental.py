"""Streaming jobs over the landing area of the transaction feed.

Every job handles a micro-batch with plain DataFrame operations in
``foreachBatch``; all but the first keep what they must remember in change logs:

* ``refresh_fact``: each micro-batch is one more load of the warehouse's fact, so
  late rows and corrections win by ``landed_at`` whatever batch they arrive in.
* ``stream_daily_totals`` and ``stream_customer_days``: a log of versions knows
  what counted before.  A batch joins it for its own ids and adds signed
  changes, so a correction can lower a day that was already reported.
* ``clean_feed_stream``: an id that the clean log already holds is ignored, so
  the first row ever seen per id is kept across batches and restarts.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bankmart.functions.money import as_money
from bankmart.operators.versions import latest_per_key
from bankmart.plans import entities as E
from bankmart.plans import feed as feed_plan
from bankmart.plans.monthly_fact import apply_load
from bankmart.plans.warehouse import DIMENSIONS
from bankmart.sources.store import TableStore, checkpointed, source_tag
from bankmart.streaming.changelog import ChangeLog


def landing_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """New Parquet files under ``path`` as a stream, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _run(query_builder, checkpoint: str, trigger_once: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    q = writer.start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return q


# fact refresh -----------------------------------------------------------------

def refresh_fact(spark: SparkSession, landing: DataFrame, flags: DataFrame, store: TableStore, checkpoint: str) -> None:
    """Upsert newly landed rows into the fact of the star in ``store`` until the landing area is drained.

    ``flags`` is the table of fraud labels as it grows; labels that are new with a batch reach
    their transactions with it.  Each batch is published together with its number, so one that is
    replayed after a crash changes nothing.
    """
    name = f"stream {source_tag(checkpoint)}"

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id > int(store.mark(name) or -1):
            dims = {t: store.read(t) for t in ("dim_date", *DIMENSIONS)}
            apply_load(store, batch, flags, dims, marks={name: str(batch_id)})

    _run(landing.writeStream.foreachBatch(apply), checkpoint)


# totals of successful transactions -----------------------------------------------

VERSION_SCHEMA = "transaction_id bigint, landed_at timestamp_ntz, customer_id bigint, full_date date, ok boolean, amount decimal(15,2)"
DAILY_DELTA_SCHEMA = "full_date date, d_count bigint, d_valued bigint, d_value decimal(38,2)"
CUSTOMER_DAY_DELTA_SCHEMA = "full_date date, customer_id bigint, d_count bigint, d_valued bigint, d_value decimal(38,2)"


def _latest_versions(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, "transaction_id", "landed_at")


def _sorted_versions(rows: DataFrame) -> DataFrame:
    """The latest versions in order of their ids, so that a batch reads only the row groups near its own ids."""
    return _latest_versions(rows).repartitionByRange("transaction_id").sortWithinPartitions("transaction_id")


def _signed_changes(known: DataFrame, landed: DataFrame, keys: list[str]) -> DataFrame:
    """What ``landed`` versions change in the totals per day and ``keys``, given the ``known`` ones of the same ids."""
    before = _latest_versions(known)
    after = _latest_versions(before.unionByName(landed))
    signed = after.withColumn("sign", F.lit(1)).unionByName(before.withColumn("sign", F.lit(-1)))
    counted = signed.where(F.col("ok") & F.col("full_date").isNotNull())
    for key in keys:
        counted = counted.where(F.col(key).isNotNull())
    return counted.groupBy("full_date", *keys).agg(
        F.sum("sign").cast("long").alias("d_count"),
        F.sum(F.when(F.col("amount").isNotNull(), F.col("sign")).otherwise(0)).cast("long").alias("d_valued"),
        as_money(F.coalesce(F.sum(F.col("amount") * F.col("sign")), F.lit(0))).alias("d_value"),
    )


def _stream_changes(spark: SparkSession, landing: DataFrame, log_root: str, checkpoint: str, keys: list[str]) -> None:
    """Log the signed changes of every micro-batch, and then the versions that it brought.

    A batch that is replayed after a crash between the two writes finds its changes
    logged and only adds the versions.
    """
    changes, versions = ChangeLog(spark, log_root), ChangeLog(spark, f"{log_root}/versions")

    def apply(batch: DataFrame, batch_id: int) -> None:
        if versions.committed(batch_id):
            return
        rows = batch.withColumns({"full_date": F.col("transaction_date"), "ok": E.is_success()})
        columns = [f.name for f in StructType.fromDDL(VERSION_SCHEMA)]
        landed = checkpointed(_latest_versions(rows.select(*columns)))
        low, high = landed.agg(F.min("transaction_id"), F.max("transaction_id")).first()
        near = versions.read(VERSION_SCHEMA).where(F.col("transaction_id").between(low, high))
        known = near.join(landed.select("transaction_id"), "transaction_id", "left_semi")
        changes.append(batch_id, _signed_changes(known, landed, keys))
        versions.append(batch_id, landed)

    _run(landing.writeStream.foreachBatch(apply), checkpoint)


def stream_daily_totals(spark: SparkSession, landing: DataFrame, log_root: str, checkpoint: str) -> None:
    """Keep signed daily changes of successful transactions up to date from the landing stream."""
    _stream_changes(spark, landing, log_root, checkpoint, [])


def _sum_deltas(keys: list[str]):
    def reduce(d: DataFrame) -> DataFrame:
        return d.groupBy(*keys).agg(
            F.sum("d_count").alias("d_count"), F.sum("d_valued").alias("d_valued"), as_money(F.sum("d_value")).alias("d_value")
        )

    return reduce


def _compact(spark: SparkSession, log_root: str, schema: str, keys: list[str]) -> None:
    ChangeLog(spark, log_root).compact(schema, _sum_deltas(keys))
    ChangeLog(spark, f"{log_root}/versions").compact(VERSION_SCHEMA, _sorted_versions)


def compact_daily_totals(spark: SparkSession, log_root: str) -> None:
    """Fold the logged changes and versions into snapshots."""
    _compact(spark, log_root, DAILY_DELTA_SCHEMA, ["full_date"])


def compact_customer_days(spark: SparkSession, log_root: str) -> None:
    """Fold the logged changes and versions into snapshots."""
    _compact(spark, log_root, CUSTOMER_DAY_DELTA_SCHEMA, ["full_date", "customer_id"])


def read_daily_totals(spark: SparkSession, log_root: str) -> DataFrame:
    d = ChangeLog(spark, log_root).read(DAILY_DELTA_SCHEMA)
    g = d.groupBy("full_date").agg(F.sum("d_count").alias("txn_count"), F.sum("d_valued").alias("_valued"), F.sum("d_value").alias("_value"))
    return g.where(F.col("txn_count") > 0).select(
        "full_date", "txn_count", F.when(F.col("_valued") > 0, as_money(F.col("_value"))).alias("total_value")
    )


def stream_customer_days(spark: SparkSession, landing: DataFrame, log_root: str, checkpoint: str) -> None:
    """Keep signed customer-day changes of successful transactions up to date."""
    _stream_changes(spark, landing, log_root, checkpoint, ["customer_id"])


def read_velocity_alerts(
    spark: SparkSession, log_root: str, holders: DataFrame, max_count: int = 15, max_value: Decimal = Decimal("1000000000.00")
) -> DataFrame:
    d = ChangeLog(spark, log_root).read(CUSTOMER_DAY_DELTA_SCHEMA)
    g = d.groupBy("full_date", "customer_id").agg(
        F.sum("d_count").alias("txn_count"), F.sum("d_valued").alias("_valued"), F.sum("d_value").alias("_value")
    )
    g = g.withColumn("total_value", F.when(F.col("_valued") > 0, as_money(F.col("_value"))))
    g = g.where((F.col("txn_count") > 0) & ((F.col("txn_count") > max_count) | (F.col("total_value") > F.lit(max_value))))
    j = g.join(E.customers(holders).select("customer_id", "full_name"), "customer_id")
    return j.select("full_date", "customer_id", "full_name", "txn_count", "total_value")


# feed cleaning ---------------------------------------------------------------

CLEAN_SCHEMA = (
    "transaction_id string, account_id string, transaction_amount decimal(18,2), transaction_date timestamp_ntz, "
    "transaction_type string, location string, device_id string, ip_address string, merchant_id string, channel string, "
    "customer_age smallint, customer_occupation string, transaction_duration int, login_attempts smallint, "
    "account_balance decimal(18,2), previous_transaction_date timestamp_ntz"
)


def clean_feed_stream(spark: SparkSession, raw_landing: DataFrame, log_root: str, checkpoint: str) -> None:
    """Append the cleaned first row of every new TransactionID to the clean log."""
    log = ChangeLog(spark, log_root)
    positioned = raw_landing.select(
        *feed_plan.FEED_RENAMES, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        log.append(batch_id, feed_plan.clean_feed(batch).join(read_clean_feed(spark, log_root).select("transaction_id"), "transaction_id", "left_anti"))

    _run(positioned.writeStream.foreachBatch(apply), checkpoint)


def read_clean_feed(spark: SparkSession, log_root: str) -> DataFrame:
    """The clean rows of all committed batches."""
    return ChangeLog(spark, log_root).read(CLEAN_SCHEMA)
