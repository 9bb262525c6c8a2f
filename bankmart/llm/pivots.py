"""Exact search for the highest inner products with a pivot-distance index.

One more coordinate gives all vectors the same length, so that the highest inner
product with a query is the smallest distance from it.  Every vector is keyed by
its nearest pivot and its distance from it; neighbouring distances form annuli of
similar size.  A query first visits the annuli that may hold the best vectors.
The triangle inequality then bounds what every other annulus can offer: only those
that may still beat the query's k-th best score are visited, so nothing is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankmart.llm.lexical import highest
from bankmart.sources.store import checkpointed

#: Pivots, and the vectors that they are picked from.
PIVOTS, SAMPLE = 32, 4096
#: Steps in which the distance from a pivot is counted.
RINGS = 1024
#: Vectors of an annulus that one task holds at a time.
ANNULUS_ROWS = 16_384
#: Queries that are compared with them at once.
QUERY_ROWS = 256


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass
class Pivots:
    """The pivots as rows of ``at``, with the added coordinate ``height``, and the ``length`` that this gives all vectors."""

    at: np.ndarray
    height: np.ndarray
    length: float

    @classmethod
    def pick(cls, sample: np.ndarray, length: float, count: int) -> "Pivots":
        """Each pivot is the vector of ``sample`` that is farthest from those before."""
        sample = sample.astype(np.float64)
        all_of_them = cls(sample, cls.heights(sample, length), length)
        picked, gap = [0], all_of_them.distances(sample[:1], all_of_them.height[:1])[0]
        while len(picked) < count and gap.max() > 0:
            picked.append(int(gap.argmax()))
            gap = np.minimum(gap, all_of_them.distances(sample[picked[-1:]], all_of_them.height[picked[-1:]])[0])
        return cls(sample[picked], all_of_them.height[picked], length)

    @staticmethod
    def heights(x: np.ndarray, length: float) -> np.ndarray:
        return np.sqrt(np.maximum(length**2 - (x**2).sum(axis=1), 0))

    def distances(self, x: np.ndarray, height: np.ndarray) -> np.ndarray:
        """From each row of ``x``, which has the common length, to each pivot."""
        return np.sqrt(np.maximum(2 * (self.length**2 - x @ self.at.T - np.outer(height, self.height)), 0))


def _keyed(batches: Iterator[pa.RecordBatch], pivots: Pivots) -> Iterator[pa.RecordBatch]:
    """Add each vector's nearest pivot, its distance from it, and the ring that this distance lies in."""
    for batch in batches:
        if batch.num_rows:
            x = _matrix(batch.column(2)).astype(np.float64)
            distance = pivots.distances(x, pivots.heights(x, pivots.length))
            nearest = distance.argmin(axis=1)
            distance = distance.min(axis=1)
            ring = np.minimum(distance * (RINGS / (2 * pivots.length or 1)), RINGS - 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, (nearest, ring, distance))], [*batch.schema.names, "pivot", "ring", "distance"])


def annuli(rings: pa.Table, rows: int) -> pa.Table:
    """Join neighbouring ``rings`` of a pivot while they have at most ``rows`` vectors.

    ``rings`` has ``pivot, ring, n, low, high``; the result adds ``annulus``.
    """
    number, held, last, out = -1, 0, None, []
    rings = rings.sort_by([("pivot", "ascending"), ("ring", "ascending")])
    for pivot, n in zip(rings.column("pivot").to_pylist(), rings.column("n").to_pylist()):
        if pivot != last or held + n > rows:
            number, held, last = number + 1, 0, pivot
        held += n
        out.append(number)
    return rings.append_column("annulus", pa.array(out, pa.int64()))


@dataclass
class Index:
    """What a query needs to know of all annuli: their pivots, vectors and distances."""

    pivots: Pivots
    pivot: np.ndarray
    n: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def most(self, q: np.ndarray) -> np.ndarray:
        """The highest inner product that each row of ``q`` can have with a vector of each annulus."""
        own = np.sqrt((q**2).sum(axis=1))
        stretch = np.where(own > 0, self.pivots.length / np.where(own > 0, own, 1), 1)
        x = q * stretch[:, None]
        # a query of length 0 has the product 0 with everything, whatever its distance
        away = self.pivots.distances(x, np.zeros(len(q)))
        from_pivot = away[:, self.pivot]
        least = np.maximum(from_pivot - self.high, self.low - from_pivot)
        # a vector's own pivot is nearer to it than the query's nearest pivot
        least = np.maximum(least, (from_pivot - away.min(axis=1)[:, None]) / 2)
        bound = (2 * self.pivots.length**2 - np.maximum(least, 0) ** 2) / 2 / stretch[:, None]
        return np.where(own[:, None] > 0, bound, 0) + 1 + 1e-6 * self.pivots.length * own[:, None]


def _visits(batches: Iterator[pa.RecordBatch], index: Index, k: int, first: bool) -> Iterator[pa.RecordBatch]:
    """The annuli that each query visits: at ``first`` the best ones with more than ``k`` vectors, later the others that its ``least`` score admits."""
    for batch in batches:
        for at in range(0, batch.num_rows, QUERY_ROWS):
            part = batch.slice(at, QUERY_ROWS)
            most = index.most(_matrix(part.column(1)).astype(np.float64))
            order = np.argsort(-most, axis=1, kind="stable")
            before = np.cumsum(index.n[order], axis=1) - index.n[order]
            chosen = np.empty(most.shape, bool)
            np.put_along_axis(chosen, order, before <= k, axis=1)
            if not first:
                chosen = ~chosen & (most >= part.column(2).to_numpy()[:, None])
            query, annulus = np.nonzero(chosen)
            yield pa.RecordBatch.from_arrays([pa.array(annulus), *part.take(pa.array(query)).columns], ["annulus", *part.schema.names])


def _scores(batches: Iterator[pa.RecordBatch], k: int, exact: type) -> Iterator[pa.RecordBatch]:
    """The ``k`` best vectors of each part of an annulus for each of its visitors; rows come sorted by part, its vectors first."""
    group, ids, held, known = None, [], [], None
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in range(2)], axis=1)
        asks = batch.column(2).to_numpy(zero_copy_only=False)
        changes = (keys[1:] != keys[:-1]).any(axis=1) | (asks[1:] != asks[:-1])
        cuts = [0, *(np.flatnonzero(changes) + 1), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if tuple(keys[a]) != group:
                group, ids, held, known = tuple(keys[a]), [], [], None
            own, x = batch.column(3).to_numpy()[a:b], _matrix(batch.column(4).slice(a, b - a)).astype(exact)
            if not asks[a]:
                ids.append(own)
                held.append(x)
                continue
            if not held:
                continue
            known = known or (np.concatenate(ids), np.concatenate(held))
            least = batch.column(5).to_numpy()[a:b]
            for at in range(0, b - a, QUERY_ROWS):
                q = slice(at, at + QUERY_ROWS)
                score = (x[q] @ known[1].T).astype(np.int64)
                wanted = (score >= least[q, None]) & (own[q, None] != known[0])
                if score.shape[1] > k + 1:
                    # the query itself may be among these
                    wanted &= score >= np.partition(score, -k - 1, axis=1)[:, -k - 1, None]
                query, vector = np.nonzero(wanted)
                query, value, vector = highest(query, score[query, vector], known[0][vector], k)
                yield pa.RecordBatch.from_arrays(list(map(pa.array, (own[q][query], vector, value))), ["query_id", "vec_id", "score"])


def highest_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` highest inner products of each row where ``is_query`` holds: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``, whole numbers both; squares of a vector must
    add up to less than 2**63.  Equal scores are ranked by ascending ``vec_id``.  A row is no
    candidate of a query with its own id.  Vectors that are NULL, hold a NULL or have another
    length than most, and rows without an id, take no part.  Other rows that repeat an id are
    vectors of their own; of queries that repeat one, the one that sorts first asks.
    The pivots come from a sample of ``SAMPLE`` vectors; they decide how much is skipped, never
    the result.  Needs ``spark.checkpoint.dir``.
    """
    valid = vectors.where(F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: x.isNotNull())).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.coalesce(is_query, F.lit(False)).alias("asks"), F.col("embedding").cast("array<bigint>").alias("embedding")
    )
    square = F.aggregate("embedding", F.lit(0).cast("long"), lambda s, x: s + x * x)
    widths = valid.groupBy(F.size("embedding").alias("width")).agg(F.count(F.lit(1)).alias("n"), F.max(square).alias("square")).orderBy(F.desc("n"), "width").first()
    if widths is None or not widths.width:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    valid = valid.where(F.size("embedding") == widths.width)
    sample = np.array([r.embedding for r in valid.orderBy(F.xxhash64("vec_id"), "embedding").limit(SAMPLE).select("embedding").collect()])
    pivots = Pivots.pick(sample, float(np.sqrt(widths.square)), PIVOTS)
    fields = "vec_id long, asks boolean, embedding array<bigint>, pivot long, ring long, distance double"
    keyed = checkpointed(valid.mapInArrow(partial(_keyed, pivots=pivots), fields))

    # at most PIVOTS * RINGS rows, whatever the size of the table
    rings = keyed.groupBy("pivot", "ring").agg(F.count(F.lit(1)).alias("n"), F.min("distance").alias("low"), F.max("distance").alias("high"))
    places = annuli(rings.toArrow(), ANNULUS_ROWS)
    whole = places.group_by("annulus").aggregate([("pivot", "min"), ("n", "sum"), ("low", "min"), ("high", "max")]).sort_by("annulus")
    index = Index(pivots, *(whole.column(c).to_numpy() for c in ("pivot_min", "n_sum", "low_min", "high_max")))
    parts = F.ceil(F.col("n") / ANNULUS_ROWS)
    session = vectors.sparkSession
    sizes = F.broadcast(session.createDataFrame(whole.select(["annulus", "n_sum"]).rename_columns(["annulus", "n"])).select("annulus", parts.alias("parts")))
    numbered = F.broadcast(session.createDataFrame(places.select(["pivot", "ring", "annulus"])))
    columns = ["annulus", "part", "asks", "vec_id", "embedding", "least"]
    indexed = keyed.join(numbered, ["pivot", "ring"]).join(sizes, "annulus").select(
        "annulus", F.pmod(F.xxhash64("vec_id"), "parts").alias("part"), F.lit(False).alias("asks"), "vec_id", "embedding", F.lit(0).cast("long").alias("least")
    )

    def visited(queries: DataFrame, first: bool) -> DataFrame:
        """``query_id, vec_id, score`` of the vectors that the queries meet and that reach their ``least`` score."""
        visits = queries.mapInArrow(partial(_visits, index=index, k=k, first=first), "annulus long, vec_id long, embedding array<bigint>, least long")
        each_part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
        asking = visits.join(sizes, "annulus").select("annulus", each_part.alias("part"), F.lit(True).alias("asks"), "vec_id", "embedding", "least")
        dealt = indexed.select(*columns).unionByName(asking.select(*columns)).repartition("annulus", "part").sortWithinPartitions("annulus", "part", "asks")
        # sums of doubles are exact below 2**53
        exact = np.float64 if widths.square < 1 << 53 else np.int64
        return dealt.mapInArrow(partial(_scores, k=k, exact=exact), "query_id long, vec_id long, score long")

    queries = keyed.where("asks").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    least_of_all = F.lit(-(1 << 63)).cast("long")
    found = checkpointed(visited(queries.select("vec_id", "embedding", least_of_all.alias("least")), first=True))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    reached = found.withColumn("rank", rank).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
    again = queries.join(reached, "vec_id", "left").select("vec_id", "embedding", F.coalesce("least", least_of_all).alias("least"))
    ranked = found.unionByName(visited(again, first=False)).withColumn("rank", rank)
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def highest_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 highest inner products of every hundredth of the ``embeddings``, in steps of 1/1024.

    Vectors with a NULL or non-finite component take no part.
    """
    rows = spark.read.parquet(f"{source_dir}/embeddings.parquet").select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = rows.where(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    steps = finite.withColumn("embedding", F.transform("embedding", lambda x: F.floor(x * 1024)))
    return highest_products(steps, F.col("vec_id") % 100 == 0)
