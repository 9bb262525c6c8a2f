"""Dimension upserts with stable surrogate keys (SCD type 1) on plain Parquet.

Parquet tables have no MERGE and no identity column.  An upsert joins target and
source on the natural key; a source row keeps the surrogate key of the target row
that it replaces.  New keys start after the largest key in use, so a key is never
handed out twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankmart.sources.store import checkpointed


class LoadCheckError(ValueError):
    """Raised before writing when the rows to load break a key rule."""


def check_unique_keys(df: DataFrame, keys: Sequence[str], what: str) -> None:
    """Raise if a key is NULL or repeated in ``df`` (one Spark job; run before writing)."""
    keys = list(keys)
    any_null = None
    for k in keys:
        c = F.col(k).isNull()
        any_null = c if any_null is None else (any_null | c)
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    stats = per_key.agg(F.max("_n").alias("most"), F.max(any_null.cast("int")).alias("nulls")).first()
    if stats is not None and stats["nulls"]:
        raise LoadCheckError(f"{what}: NULL key in {keys}")
    if stats is not None and stats["most"] is not None and stats["most"] > 1:
        raise LoadCheckError(f"{what}: repeated key in {keys}")


def assign_keys(rows: DataFrame, key_col: str, start: int = 0) -> DataFrame:
    """Give each row a new surrogate key: ``start + 1, start + 2, ...`` in no particular order.

    ``start`` is the largest key in use.  The rows are written once where they are; every
    partition then gets a block of keys as large as its row count, so nothing is sorted.
    """
    placed = checkpointed(rows.withColumn("_at", F.monotonically_increasing_id()))
    # the upper bits hold the partition, the lower 33 bits count its rows
    part, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    counts = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition
    blocks = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    numbered = placed.withColumn("_part", part).join(F.broadcast(blocks), "_part")
    return numbered.withColumn(key_col, F.lit(int(start)) + F.col("_before") + place + 1).drop("_at", "_part", "_before")


def upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str], key_col: str) -> DataFrame:
    """SCD type 1 upsert on ``keys``.

    Matching rows take every source value (NULLs included) and keep their
    ``key_col``; new rows get fresh keys; target rows absent from the source
    stay.  ``source`` must not hold ``key_col`` and must have unique keys.
    Result columns: ``key_col`` followed by the source columns.

    One full outer join on the keys decides all three cases, so each side is
    shuffled once.
    """
    keys = list(keys)
    columns = [key_col, *source.columns]
    if target is None:
        return assign_keys(source, key_col).select(*columns)
    values = [c for c in source.columns if c not in keys]
    old = target.select(*keys, F.col(key_col), F.struct(*[F.col(c) for c in values], F.lit(True).alias("_is")).alias("_old"))
    new = source.select(*keys, F.struct(*[F.col(c) for c in values], F.lit(True).alias("_is")).alias("_new"))
    joined = old.join(new, keys, "full_outer").select(*keys, key_col, F.coalesce("_new", "_old").alias("_now"))
    joined = checkpointed(joined.select(key_col, *[F.col(c) if c in keys else F.col(f"_now.{c}") for c in source.columns]))
    max_key = joined.agg(F.max(key_col)).first()[0] or 0
    inserted = assign_keys(joined.where(F.col(key_col).isNull()).drop(key_col), key_col, max_key)
    return joined.where(F.col(key_col).isNotNull()).unionByName(inserted)


def insert_missing(target: DataFrame | None, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add source rows whose key is new; rows already present never change."""
    if target is None:
        return source
    target = target.select(*source.columns)
    return target.unionByName(source.join(target.select(*keys), list(keys), "left_anti").select(*source.columns))
