"""Choosing one row per key.

All operators here are aggregations, not windows: Spark combines them on the
map side, so a key that holds a large share of the rows never lands whole in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType, TimestampType

FIXED_WIDTH = (BooleanType, DateType, NumericType, TimestampNTZType, TimestampType)


def latest_per_key(df: DataFrame, key: str, order: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The row with the largest ``order`` value per ``key``.

    Rows that are equal in ``key`` and ``order`` must be copies.  Only ``columns``
    (default: all) are carried through the shuffle, so callers prune early.  Text has
    no fixed width and makes Spark sort all rows; without it, rows are only hashed.
    """
    carried = [c for c in (columns if columns is not None else df.columns) if c not in (key, order)]
    if carried and all(isinstance(df.schema[c].dataType, FIXED_WIDTH) for c in [key, order, *carried]):
        latest = df.groupBy(key).agg(F.max(order).alias(order), *[F.max_by(c, order).alias(c) for c in carried])
        return latest.select(key, order, *carried)
    picked = df.groupBy(key).agg(F.max(F.struct(F.col(order), *[F.col(c) for c in carried])).alias("_v"))
    return picked.select(key, *[F.col(f"_v.{c}").alias(c) for c in [order, *carried]])


def _nulls_last_struct(columns: Sequence[str]) -> Column:
    parts = []
    for i, c in enumerate(columns):
        parts.append(F.col(c).isNull().alias(f"n{i}"))
        parts.append(F.col(c).alias(f"v{i}"))
    return F.struct(*parts)


def first_by_columns(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: the one that sorts first on its other columns.

    The other columns are compared in table order, ascending, NULLs last,
    which makes the survivor repeatable whatever order the rows arrive in.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min(_nulls_last_struct(others)).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.v{i}").alias(c) for i, c in enumerate(others)])


def first_by_position(df: DataFrame, keys: Sequence[str], position: Sequence[str]) -> DataFrame:
    """One row per key: the earliest by ``position`` columns (e.g. file and row index).

    The position columns are dropped from the result.  NULL keys form one group.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys and c not in position]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*[F.col(p) for p in position], *[F.col(c) for c in others])).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in others]).select(*[c for c in df.columns if c not in position])


def distinct_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key where rows that share a key are copies."""
    return df.dropDuplicates(list(keys))


def conform(df: DataFrame, schema) -> DataFrame:
    """Narrow ``df`` to the columns of ``schema`` (a StructType), cast to their types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
