"""Global ordering without a single-partition window.

``Window.orderBy`` with no partition moves every row to one task.  These
operators range-partition the rows, number them inside each partition and add
the running total of the partitions before them.  The only single-partition
step works on one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankmart.sources.store import checkpointed


def _range_split(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The rows in range partitions with their partition's number, materialized.

    Spark samples range bounds anew for every exchange; the numbers inside the
    partitions and the offsets between them must come from the same split.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return checkpointed(df.repartitionByRange(parts, *order).withColumn("_pid", F.spark_partition_id()))


def prefix_sum(df: DataFrame, order: Sequence[Column], value: str, out: str, inclusive: bool = True) -> DataFrame:
    """Running total of ``value`` over the whole DataFrame in ``order``.

    ``order`` must be a total order (unique), so the result is deterministic.
    """
    split = _range_split(df, order)
    frame = Window.partitionBy("_pid").orderBy(*order)
    frame = frame.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    local = split.withColumn("_local", F.coalesce(F.sum(value).over(frame), F.lit(0)))
    totals = split.groupBy("_pid").agg(F.sum(value).alias("_part"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", F.coalesce(F.sum("_part").over(before), F.lit(0)).alias("_offset"))
    return local.join(F.broadcast(offsets), "_pid").withColumn(out, F.col("_offset") + F.col("_local")).drop("_pid", "_local", "_offset")


def row_number_global(df: DataFrame, order: Sequence[Column], out: str = "row_number") -> DataFrame:
    """1, 2, 3, ... over the whole DataFrame in a unique ``order``."""
    return prefix_sum(df.withColumn("_one", F.lit(1).cast("long")), order, "_one", out).drop("_one")


def rank_global(df: DataFrame, col: str, ascending: bool = True, out: str = "rank") -> DataFrame:
    """SQL ``rank()`` over the whole DataFrame: 1 + the rows strictly before this value.

    Rows are first collapsed to one per distinct value with its count, so a
    value shared by many rows is never sorted as a whole group.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    order = F.col(col).asc_nulls_last() if ascending else F.col(col).desc_nulls_last()
    ranked = prefix_sum(counts, [order], "_n", "_before", inclusive=False)
    ranked = ranked.select(F.col(col).alias("_rank_value"), (F.col("_before") + 1).alias(out))
    return df.join(ranked, F.col(col).eqNullSafe(F.col("_rank_value")), "inner").drop("_rank_value")
