"""Column profiles stored with every monthly load of the transaction feed, and how the loads differ.

A profile holds mergeable sketches: HyperLogLog for distinct values and KLL for the
distribution of money columns.  A new load is profiled in one pass and compared with
the stored profiles, so earlier loads are never read again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankmart.sources.catalog import Sources
from bankmart.sources.store import TableStore, checkpointed, source_tag, workspace

PROFILES = "load_profiles"
PROFILE_SCHEMA = "load_month string, row_count bigint, column_name string, null_count bigint, distinct_sketch binary, value_sketch binary"
MEASURES = ("amount", "balance_before", "balance_after")
#: Distinct counts are off by about 0.8 %, ranks by less than 0.5 %.
DISTINCT_BITS, QUANTILE_SIZE = 14, 1000
#: Evenly spaced quantiles that stand for a load's distribution.
QUANTILES = 400


def load_month() -> F.Column:
    return F.date_format("landed_at", "yyyy-MM")


def profile_loads(feed: DataFrame) -> DataFrame:
    """One row per load month and column: rows, NULLs and the sketches of its values."""
    columns = [c for c in feed.columns if c != "landed_at"]
    measured = []
    for c in columns:
        measured += [F.count(c).alias(f"n_{c}"), F.hll_sketch_agg(F.col(c).cast("string"), DISTINCT_BITS).alias(f"d_{c}")]
        if c in MEASURES:
            measured.append(F.kll_sketch_agg_double(F.col(c).cast("double"), QUANTILE_SIZE).alias(f"v_{c}"))
    wide = feed.groupBy(load_month().alias("load_month")).agg(F.count(F.lit(1)).alias("row_count"), *measured)
    one = lambda c: F.struct(
        F.lit(c).alias("column_name"), (F.col("row_count") - F.col(f"n_{c}")).alias("null_count"), F.col(f"d_{c}").alias("distinct_sketch"),
        # an empty sketch has no quantiles
        (F.when(F.col(f"n_{c}") > 0, F.col(f"v_{c}")) if c in MEASURES else F.lit(None).cast("binary")).alias("value_sketch"),
    )
    return wide.select("load_month", "row_count", F.inline(F.array(*map(one, columns))))


def add_profiles(store: TableStore, feed: DataFrame) -> None:
    """Profile the loads that are later than those in ``store``, each in a folder of its own."""
    known = max((name.split("/")[1] for name in store.locations(f"{PROFILES}/")), default=None)
    if known is not None:
        year, month = map(int, known.split("-"))
        feed = feed.where(F.col("landed_at") >= F.lit(date(year + month // 12, month % 12 + 1, 1)))
    profiles = checkpointed(profile_loads(feed))
    months = [m[0] for m in profiles.select("load_month").distinct().collect()]
    if months:
        placed = profiles.withColumn("load", F.col("load_month")).repartition("load")
        folder = store.stage({PROFILES: placed}, partition_by={PROFILES: ["load"]})[PROFILES]
        store.publish({f"{PROFILES}/{m}": f"{folder}/load={m}" for m in months})


def read_profiles(store: TableStore) -> DataFrame:
    """The profiles of all loads so far."""
    return store.spark.read.schema(PROFILE_SCHEMA).parquet(*store.locations(f"{PROFILES}/").values())


def load_drift(profiles: DataFrame) -> DataFrame:
    """One row per load and column: its counts and median beside those of the load before."""
    before = Window.partitionBy("column_name").orderBy("load_month")
    so_far = before.rowsBetween(Window.unboundedPreceding, 0)
    median = F.kll_sketch_get_quantile_double("value_sketch", F.lit(0.5))
    found = profiles.withColumns({"distinct_count": F.hll_sketch_estimate("distinct_sketch"), "median_value": F.when(F.col("value_sketch").isNotNull(), median)})
    found = found.withColumns({
        "previous_distinct_count": F.lag("distinct_count").over(before),
        "distinct_so_far": F.hll_sketch_estimate(F.hll_union_agg("distinct_sketch").over(so_far)),
        "_previous": F.lag("median_value").over(before),
    })
    # ranks can only be asked for constants, so the share of evenly spaced quantiles stands for the share of values
    spaced = F.kll_sketch_get_quantile_double("value_sketch", F.lit([(k + 0.5) / QUANTILES for k in range(QUANTILES)]))
    below = F.size(F.filter(spaced, lambda q: q <= F.col("_previous"))) * (100 / QUANTILES)
    return found.select(
        "load_month", "column_name", "row_count", "null_count", "distinct_count", "previous_distinct_count", "distinct_so_far", "median_value",
        F.when(F.col("value_sketch").isNotNull() & F.col("_previous").isNotNull(), below).alias("below_previous_pct"),
    )


def load_drift_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the loads of ``txn_feed`` that have no profile yet, then compare all of them."""
    store = TableStore(spark, workspace(spark, f"profiles/{source_tag(source_dir)}"))
    add_profiles(store, Sources(spark, source_dir).txn_feed)
    return load_drift(read_profiles(store))
