"""Connected components by forests inside tasks and stars between them.

Every task first reduces its edges to a spanning forest of stars, so what is
left never exceeds the nodes that it has met.  Forests that fit into one task are
merged there.  Larger ones go through rounds of large-star and small-star (Kiveris
et al., "Connected Components in MapReduce and Beyond", SoCC 2014), whose number
grows with the logarithm of the component diameter.  Lineage is cut with a
reliable checkpoint after each step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.sources.store import checkpointed

#: Edges that one task reduces at a time.
TASK_EDGES = 1_000_000


def spanning_stars(u: np.ndarray, v: np.ndarray, nodes: int) -> np.ndarray:
    """The smallest node connected to each of the nodes ``0 .. nodes - 1`` over the edges ``u, v``."""
    label = np.arange(nodes)
    while len(u):
        u, v = label[u], label[v]
        apart = u != v
        u, v = u[apart], v[apart]
        np.minimum.at(label, np.maximum(u, v), np.minimum(u, v))
        above = label[label]
        while (above != label).any():
            label, above = above, above[above]
    return label


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges ``u, v`` from the smallest node ``u`` of each connected part to its other nodes ``v``."""

    def reduced(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        coded = pa.chunked_array([*rows.column(0).chunks, *rows.column(1).chunks], rows.schema.field(0).type).combine_chunks().dictionary_encode()
        order = pc.sort_indices(coded.dictionary)
        place = np.empty(len(order), np.int64)
        place[order.to_numpy()] = np.arange(len(order))
        ends = place[coded.indices.to_numpy()]
        label = spanning_stars(ends[: len(rows)], ends[len(rows) :], len(order))
        leaves = np.flatnonzero(label != np.arange(len(order)))
        names = coded.dictionary.take(order)
        return pa.RecordBatch.from_arrays([names.take(pa.array(label[leaves])), names.take(pa.array(leaves))], ["u", "v"])

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= TASK_EDGES:
            held = [reduced(held)]
            size = held[0].num_rows
            if size >= TASK_EDGES // 2:
                yield held[0]
                held, size = [], 0
    if size:
        yield reduced(held)


def _distinct(e: DataFrame) -> DataFrame:
    return e.where(F.col("u") != F.col("v")).select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("m", "u").alias("m"))
    return _distinct(e.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(e: DataFrame) -> DataFrame:
    low = e.groupBy("v").agg(F.min("u").alias("m"))
    j = e.join(low, "v")
    return _distinct(j.select(F.col("u"), F.col("m").alias("v")).unionByName(j.select(F.col("v").alias("u"), F.col("m").alias("v"))))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component`` for every node linked with another; component is the smallest node id.

    Node ids are whole numbers or text, of one type on both sides.  Edges without one of
    their ends and edges from a node to itself are ignored.  Uses ``DataFrame.checkpoint``
    and so needs the session's checkpoint folder (``spark.checkpoint.dir``).
    """
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where(F.col("u") != F.col("v"))
    kind = e.schema["u"].dataType.simpleString()

    def forest(rows: DataFrame) -> DataFrame:
        return checkpointed(rows.mapInArrow(_forest, f"u {kind}, v {kind}"))

    e = forest(e)
    before = None
    while True:
        now = e.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("sum")).first()
        if now.n <= TASK_EDGES:
            e = forest(e.coalesce(1))
            break
        if now == before:
            break
        before, e = now, checkpointed(_small_star(_large_star(e)))
    # every edge now leads from a component's smallest node to one of its other nodes
    leaves = e.select(F.col("v").alias("node"), F.col("u").alias("component"))
    return leaves.unionByName(e.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct())
