"""Ordered computations per key that stay balanced when one key is huge.

A plain ``Window.partitionBy(key)`` sends all of a key's rows to one task; a
corporate account holding a tenth of the feed would then sort in one task.
These operators also split each key by a time bucket, compute inside
(key, bucket) partitions, and carry what crosses a bucket edge through a small
table with one row per (key, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankmart.functions.calendar import epoch_micros


def running_total(
    df: DataFrame, key: str, order: Sequence[str], value: str, bucket: Column, out: str, out_type: str = "decimal(38,2)"
) -> DataFrame:
    """Running sum of ``value`` per ``key`` in ``order`` (a unique order within the key).

    ``bucket`` must not decrease along ``order`` (e.g. the hour of a timestamp that
    leads ``order``).  Equals ``sum(value) over (partition by key order by order)``.
    """
    b = df.withColumn("_bucket", bucket)
    totals = b.groupBy(key, "_bucket").agg(F.sum(value).alias("_bucket_total"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, "_bucket", F.sum("_bucket_total").over(before).alias("_offset"))
    inside = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = b.join(offsets, [key, "_bucket"])
    total = F.coalesce(F.col("_offset"), F.lit(0)) + F.sum(value).over(inside)
    return joined.withColumn(out, total.cast(out_type)).drop("_bucket", "_offset")


def running_best(
    df: DataFrame, key: str, order: Sequence[str], value: str, bucket: Column, out: str, largest: bool = True
) -> DataFrame:
    """Running maximum of ``value`` per ``key`` in ``order``, or the minimum if not ``largest``; NULLs are passed over.

    ``bucket`` must not decrease along ``order``, as in ``running_total``.
    """
    pick, of = (F.max, F.greatest) if largest else (F.min, F.least)
    b = df.withColumn("_bucket", bucket)
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    best = b.groupBy(key, "_bucket").agg(pick(value).alias("_best"))
    carried = best.select(key, "_bucket", pick("_best").over(before).alias("_carried"))
    inside = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = b.join(carried, [key, "_bucket"])
    return joined.withColumn(out, of(F.col("_carried"), pick(value).over(inside))).drop("_bucket", "_carried")


def sessionize(df: DataFrame, key: str, ts: str, gap_seconds: int, bucket: Column, out: str = "session_start") -> DataFrame:
    """Label each row with the start of its session.

    Rows of one ``key`` ordered by ``ts`` stay in one session while each row is at
    most ``gap_seconds`` after the previous one.  ``bucket`` is a coarsening of
    ``ts`` (e.g. its day) that bounds the work of one task.  Rows with NULL ``ts``
    must be removed first.
    """
    gap = F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")
    b = df.withColumn("_bucket", bucket)
    edges = b.groupBy(key, "_bucket").agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    across = Window.partitionBy(key).orderBy("_bucket")
    edges = edges.withColumn("_prev_last", F.lag("_last").over(across))
    # the first row of a bucket starts a session unless the previous bucket ended close enough
    edges = edges.withColumn("_opens", F.col("_prev_last").isNull() | (F.col("_first") > F.col("_prev_last") + gap))
    inside = Window.partitionBy(key, "_bucket").orderBy(ts)
    rows = b.join(edges.select(key, "_bucket", "_first", "_opens"), [key, "_bucket"])
    rows = rows.withColumn("_prev", F.lag(ts).over(inside))
    starts = F.when(F.col("_prev").isNull(), F.when(F.col("_opens"), F.col(ts))).otherwise(
        F.when(F.col(ts) > F.col("_prev") + gap, F.col(ts))
    )
    rows = rows.withColumn("_start", starts)
    upto = inside.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_start_in_bucket", F.max("_start").over(upto))
    # latest session start of each bucket, carried forward to the buckets after it
    last_start = rows.groupBy(key, "_bucket").agg(F.max("_start").alias("_bucket_start"))
    carry_w = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = last_start.select(key, "_bucket", F.max("_bucket_start").over(carry_w).alias("_carried"))
    rows = rows.join(carried, [key, "_bucket"])
    return rows.withColumn(out, F.coalesce(F.col("_start_in_bucket"), F.col("_carried"))).drop(
        "_bucket", "_first", "_opens", "_prev", "_start", "_start_in_bucket", "_carried"
    )


def trailing_window(df: DataFrame, key: str, ts: str, width_seconds: int, sums: dict[str, Column]) -> DataFrame:
    """For each row, sums over the same key's rows with ``ts`` in
    ``(row.ts - width, row.ts]`` (ties at the same instant included).

    ``sums`` maps output names to the values to add up, which must not be NULL.  Each
    row adds its values at its time and takes them back a width later, so that one
    running sum gives every window and the work grows in step with the rows.  Each row
    is also copied into the following width-sized bucket as context, so a (key, bucket)
    partition holds at most two buckets of rows whatever the size of the key.
    """
    micros = width_seconds * 1_000_000
    base = df.withColumns({"_t": epoch_micros(F.col(ts)), **{f"_add_{name}": value for name, value in sums.items()}})
    base = base.withColumn("_bucket", F.floor(F.col("_t") / F.lit(micros)))
    own = base.withColumn("_own", F.lit(True))
    ends = {"_t": F.col("_t") + micros, "_own": F.lit(False), **{f"_add_{name}": -F.col(f"_add_{name}") for name in sums}}
    before = base.withColumn("_bucket", F.col("_bucket") + 1).withColumn("_own", F.lit(False))
    # what a bucket's own rows take back comes after its end
    events = own.unionByName(before).unionByName(before.withColumns(ends))
    frame = Window.partitionBy(key, "_bucket").orderBy("_t").rangeBetween(Window.unboundedPreceding, 0)
    events = events.withColumns({name: F.sum(f"_add_{name}").over(frame) for name in sums})
    return events.where("_own").drop("_t", "_bucket", "_own", *[f"_add_{name}" for name in sums])


def previous_value(df: DataFrame, key: str, order: Sequence[str], value: str, bucket: Column, out: str) -> DataFrame:
    """``lag(value)`` per ``key`` in ``order`` (a unique order within the key), computed
    inside (key, bucket) partitions.

    The first row of a bucket takes the last value of the nearest earlier bucket of
    the same key, carried through a table with one row per (key, bucket).
    ``bucket`` must not decrease along ``order``.
    """
    b = df.withColumn("_bucket", bucket)
    last = b.groupBy(key, "_bucket").agg(F.max(F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))).alias("_last"))
    across = Window.partitionBy(key).orderBy("_bucket")
    carry = last.select(key, "_bucket", F.lag(F.col("_last._v")).over(across).alias("_carry"))
    inside = Window.partitionBy(key, "_bucket").orderBy(*order)
    rows = b.join(carry, [key, "_bucket"])
    prev = F.lag(value).over(inside)
    first = F.row_number().over(inside) == 1
    return rows.withColumn(out, F.when(first, F.col("_carry")).otherwise(prev)).drop("_bucket", "_carry")
