"""Joins of a large table with its dimensions where a few keys hold most of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is heavy if it holds more than this share of the rows, so there are fewer than 1 / HEAVY_SHARE of them.
HEAVY_SHARE = 0.05
#: Keys that the sketch of each task follows.
TRACKED = 1024


def heavy_keys(rows: DataFrame, keys: Sequence[str]) -> dict[str, list]:
    """The heavy values of each key column, found in one pass with bounded memory."""
    most = int(1 / HEAVY_SHARE)
    found = rows.agg(F.count(F.lit(1)).alias("_rows"), *[F.expr(f"approx_top_k(`{k}`, {most}, {TRACKED})").alias(k) for k in keys]).first()
    return {k: [x["item"] for x in found[k] or [] if x["item"] is not None and x["count"] > HEAVY_SHARE * found["_rows"]] for k in keys}


def lookup(rows: DataFrame, dimension: DataFrame, key: str, heavy: Sequence | None) -> DataFrame:
    """``rows`` with the columns of the ``dimension`` row of their ``key``, NULL where there is none.

    ``dimension`` has one row per key.  Rows with a ``heavy`` key stay where they are and meet the
    few dimension rows of these keys by broadcast; rows without a key match nothing and stay
    too.  Only the rest is shuffled, so no task gets all rows of one key.

    ``heavy`` is None for a dimension that stays small, which Spark may broadcast.  Any other is
    shuffled too: its narrow columns take little room in compressed files, by which Spark would
    judge it, and much in the driver, which every broadcast passes through.
    """
    if heavy is None:
        return rows.join(dimension, key, "left")
    if not heavy:
        return rows.join(dimension.hint("merge"), key, "left")
    apart = F.col(key).isin(list(heavy)) | F.col(key).isNull()
    few = F.broadcast(dimension.where(F.col(key).isin(list(heavy))))
    return rows.where(apart).join(few, key, "left").unionByName(rows.where(~apart).join(dimension.hint("merge"), key, "left"))
