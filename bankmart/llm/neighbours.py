"""Approximate nearest neighbours along shifted Hilbert curves.

Each curve runs through a few random projections of the vectors, shifted by a
random amount, so that close vectors get close keys on most curves.  Spark deals
the rows out by ranges of the key.  A query meets the rows of its own range and of
the two beside it; the best of all curves are ranked again by their exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankmart.sources.store import checkpointed

#: Curves, key ranges on each of them, and the dimensions and bits of a key.
CURVES, RANGES = 24, 60
DIMENSIONS, BITS = 8, 7
#: Rows of a range that one task holds at a time; longer ranges are split.
RANGE_ROWS = 20_000
#: Queries that are compared with them at once.
QUERY_ROWS = 256
#: Candidates of a query that are ranked by exact distance, for each neighbour asked for.
SHORTLIST = 4


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``cells``, whole numbers below 2**bits (Skilling's transformation)."""
    x = cells.astype(np.uint64).T.copy()
    one, none = np.uint64(1), np.uint64(0)
    levels = [np.uint64(1 << b) for b in range(bits - 1, 0, -1)]
    for q in levels:
        for i in range(len(x)):
            on = (x[i] & q) > 0
            swap = np.where(on, none, (x[0] ^ x[i]) & (q - one))
            x[0] = np.where(on, x[0] ^ (q - one), x[0] ^ swap)
            if i:
                x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for q in levels:
        turn = np.where((x[-1] & q) > 0, turn ^ (q - one), turn)
    x ^= turn
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for row in x:
            key = (key << one) | ((row >> np.uint64(b)) & one)
    return key


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten().to_numpy(zero_copy_only=False), np.float64).reshape(len(column), -1)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows, sums and sums of squares of the vectors of one partition."""
    n, total, square = 0, 0.0, 0.0
    for batch in batches:
        if batch.num_rows:
            x = _matrix(batch.column(0))
            n, total, square = n + len(x), total + x.sum(axis=0), square + (x**2).sum(axis=0)
    if n:
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([total.tolist()]), pa.array([square.tolist()])], ["n", "total", "square"])


def _on_curves(batches: Iterator[pa.RecordBatch], center: np.ndarray, spread: np.ndarray, curves: int, bounds: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """One row for each vector and curve: its key, or with ``bounds`` its range and the vector in 16-bit steps."""
    rng = np.random.default_rng(5)
    width = min(DIMENSIONS, len(center))
    turns = [np.linalg.qr(rng.normal(size=(len(center), len(center))))[0][:, :width] for _ in range(curves)]
    shifts = rng.random((curves, width))
    for batch in batches:
        if not batch.num_rows:
            continue
        x = _matrix(batch.column(1))
        scale = np.abs(x).max(axis=1) / 32767
        small = pa.array([row.tobytes() for row in np.rint(x / scale[:, None]).astype(np.int16)], pa.binary()) if bounds is not None else None
        for curve, (turn, shift) in enumerate(zip(turns, shifts)):
            z = (x - center) @ turn / np.sqrt((turn**2 * spread[:, None] ** 2).sum(axis=0) + 1e-30)
            # places between 0 and 1 by the normal distribution, moved up by the curve's shift
            cells = ((0.5 + 0.5 * np.tanh(0.8 * z) + shift) / 2 * (1 << BITS)).astype(np.int64)
            keys = hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1), BITS).astype(np.int64)
            number = pa.array(np.full(len(x), curve, np.int32))
            if bounds is None:
                yield pa.RecordBatch.from_arrays([number, pa.array(keys)], ["curve", "key"])
            else:
                part = pa.array(np.searchsorted(bounds[curve], keys, "right"))
                yield pa.RecordBatch.from_arrays([number, part, batch.column(0), batch.column(2), small, pa.array(scale)], ["curve", "part", "vec_id", "asks", "vector", "scale"])


def _nearest(batches: Iterator[pa.RecordBatch], keep: int) -> Iterator[pa.RecordBatch]:
    """The ``keep`` nearest candidates of each query in each part of a range; rows come sorted by part, its candidates first."""
    group, held, known = None, [], None

    def vectors(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        x = np.frombuffer(b"".join(rows.column("vector").to_pylist()), np.int16).reshape(rows.num_rows, -1)
        return rows.column("vec_id").to_numpy(), x * rows.column("scale").to_numpy()[:, None]

    for batch in batches:
        keys = np.stack([batch.column(k).to_numpy() for k in range(3)], axis=1)
        asks = batch.column("asks").to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1) | (asks[1:] != asks[:-1])) + 1), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if tuple(keys[a]) != group:
                group, held, known = tuple(keys[a]), [], None
            if not asks[a]:
                held.append(vectors(batch.slice(a, b - a)))
                continue
            if not held:
                continue
            known = known or tuple(map(np.concatenate, zip(*held)))
            ids, x = known
            lengths = (x**2).sum(axis=1)
            for at in range(a, b, QUERY_ROWS):
                query_ids, q = vectors(batch.slice(at, min(QUERY_ROWS, b - at)))
                distance = (q**2).sum(axis=1)[:, None] + lengths - 2 * q @ x.T
                distance[query_ids[:, None] == ids] = np.inf
                best = np.argpartition(distance, min(keep, len(ids)) - 1, axis=1)[:, :keep]
                value = np.take_along_axis(distance, best, 1)
                fine = np.isfinite(value)
                columns = [np.broadcast_to(query_ids[:, None], best.shape)[fine], ids[best][fine], value[fine]]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["query_id", "vec_id", "near"])


def range_parts(cuts: list[int], rows: int) -> list[int]:
    """In how many parts each range between ``cuts``, quantiles of ``rows`` keys, is compared.

    A key that many vectors share is several quantiles at once; all its vectors lie in the range after the last of them.
    """
    share = rows / (len(cuts) + 1)
    return [-(-int(share * (1 + (cuts.count(cuts[k - 1]) - 1 if k else 0))) // RANGE_ROWS) or 1 for k in range(len(cuts) + 1)]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, curves: int = CURVES, ranges: int = RANGES) -> DataFrame:
    """The ``k`` nearest rows of each row where ``is_query`` holds: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` (a whole number) and ``embedding``.  ``score`` is the exact
    Euclidean distance; ties go to the smaller id, and the row itself is no neighbour.
    Vectors that are NULL, zero, hold a NULL or non-finite component or have another length than
    most take no part.  Of equal vectors only the ``k`` + 1 smallest ids can be among the
    nearest, so only they are candidates.  Every curve compares a query with three of
    ``ranges`` parts of the table: vectors without any structure need many curves.  Small tables
    have fewer parts, and the smallest are compared as a whole.
    Needs ``spark.checkpoint.dir``.
    """
    value = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    valid = vectors.where(F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("embedding"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    valid = valid.where(F.col("embedding").isNotNull()).where(usable)
    widths = valid.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    result = "query_id long, rank int, vec_id long, score double"
    if widths is None:
        return vectors.sparkSession.createDataFrame([], result)
    valid = valid.where(F.size("embedding") == widths["width"])
    equal = Window.partitionBy(F.xxhash64("embedding"), F.col("embedding")).orderBy("vec_id")
    first = valid.select("vec_id", "embedding").withColumn("place", F.row_number().over(equal)).where(F.col("place") <= k + 1)
    rows = checkpointed(
        first.select("vec_id", "embedding", F.lit(False).alias("asks")).unionByName(valid.where("is_query").select("vec_id", "embedding", F.lit(True).alias("asks")))
    )
    moments = rows.select("embedding").mapInArrow(_moments, "n long, total array<double>, square array<double>").collect()
    n = sum(m.n for m in moments)
    center = np.sum([m.total for m in moments], axis=0) / n
    spread = np.sqrt(np.maximum(np.sum([m.square for m in moments], axis=0) / n - center**2, 0))

    keyed = partial(_on_curves, center=center, spread=spread, curves=curves)
    # a range has several times the neighbours asked for, so a small table has few ranges or a single one
    ranges = max(1, min(ranges, n // (4 * (k + 1))))
    cuts = [[] for _ in range(curves)]
    if ranges > 1:
        shares = [i / ranges for i in range(1, ranges)]
        keys = rows.where("not asks").mapInArrow(partial(keyed, bounds=None), "curve int, key long")
        cuts = [c.cuts for c in keys.groupBy("curve").agg(F.percentile_approx("key", shares, 10_000).alias("cuts")).orderBy("curve").collect()]
    placed = rows.mapInArrow(partial(keyed, bounds=np.array(cuts)), "curve int, part long, vec_id long, asks boolean, vector binary, scale double")

    parts = [(curve, part, splits) for curve, own in enumerate(cuts) for part, splits in enumerate(range_parts(own, n))]
    parts = F.broadcast(vectors.sparkSession.createDataFrame(parts, "curve int, part long, splits int"))
    columns = ["asks", "vec_id", "vector", "scale"]
    candidates = placed.where("not asks").join(parts, ["curve", "part"]).select("curve", "part", F.pmod(F.hash("vec_id"), "splits").alias("split"), *columns)
    around = placed.where("asks").withColumn("part", F.explode(F.sequence(F.col("part") - 1, F.col("part") + 1))).join(parts, ["curve", "part"])
    queries = around.select("curve", "part", F.explode(F.sequence(F.lit(0), F.col("splits") - 1)).alias("split"), *columns)
    dealt = candidates.unionByName(queries).repartition("curve", "part", "split").sortWithinPartitions("curve", "part", "split", "asks")
    found = dealt.mapInArrow(partial(_nearest, keep=k + 5), "query_id long, vec_id long, near double")

    merged = found.groupBy("query_id", "vec_id").agg(F.min("near").alias("near"))
    by_near = Window.partitionBy("query_id").orderBy("near", "vec_id")
    short = merged.withColumn("place", F.row_number().over(by_near)).where(F.col("place") <= SHORTLIST * k)
    theirs = rows.where("not asks").select("vec_id", F.col("embedding").alias("theirs"))
    own = rows.where("asks").select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("own"))
    squares = F.zip_with("own", "theirs", lambda a, b: (a - b) * (a - b))
    exact = short.join(theirs, "vec_id").join(own, "query_id").select("query_id", "vec_id", F.sqrt(F.aggregate(squares, F.lit(0.0), lambda s, x: s + x)).alias("score"))
    ranked = exact.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 nearest rows of every hundredth of the ``embeddings``."""
    return nearest_neighbours(spark.read.parquet(f"{source_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
