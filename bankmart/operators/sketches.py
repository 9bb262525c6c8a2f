"""Bounded-memory summaries: heavy hitters with mergeable Misra-Gries counters.

Each partition keeps at most ``k`` counters while it streams its Arrow batches;
summing the partition summaries per item gives counts that undercount by at
most ``N / (k + 1)`` in total (Agarwal et al., "Mergeable Summaries", 2012).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.sources.store import checkpointed


def _misra_gries(column: str, k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            values = batch[column].dropna()
            seen += len(batch)
            counters = counters.add(values.value_counts(), fill_value=0).astype("int64")
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({"item": counters.index.astype("int64"), "count": counters.values.astype("int64")})
        yield out
        yield pd.DataFrame({"item": [None], "count": [seen]}).astype({"item": "Int64", "count": "int64"})

    return summarize


def heavy_hitters(df: DataFrame, column: str, support: float, error: float) -> DataFrame:
    """Items of a bigint ``column`` holding at least ``support`` of the rows.

    Every item at or above ``support * N`` is returned and none below
    ``(support - error) * N``; ``approx_count`` is within ``error * N / 2`` of the
    true count.  Memory per task is ``O(1 / error)`` counters.  Needs the
    session's checkpoint folder.
    """
    k = int(2 / error) + 1
    # one pass over the input: the partition summaries are materialized, then merged
    summaries = checkpointed(df.select(column).mapInPandas(_misra_gries(column, k), "item long, count long"))
    n = summaries.where(F.col("item").isNull()).agg(F.sum("count")).first()[0] or 0
    merged = summaries.where(F.col("item").isNotNull()).groupBy("item").agg(F.sum("count").alias("low"))
    estimate = F.col("low") + F.lit(n / (k + 1) / 2)
    picked = merged.where(estimate >= F.lit((support - error / 2) * n))
    return picked.select(F.col("item").alias(column), estimate.cast("double").alias("approx_count"))
