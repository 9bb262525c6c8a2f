"""Conversations as a trie of their prefixes, which shows how much a prefix cache can save.

Each prefix has a digest that grows turn by turn.  A count-min sketch of all digests
gives every prefix an estimate that is never too low: an estimate of one proves that no
other conversation begins like this.  The nodes from there on are written where they
are.  Only prefixes that may be shared are shuffled and grouped exactly.

A node belongs to its smallest conversation, and so do all nodes on that conversation's
way on from there.  What lies below a node is therefore a sum over its members, each
with the nodes of its own, and needs no walk through the trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankmart.sources.store import checkpointed

#: The sketch has two rows of at most 2**MOST_BITS counters, and four for each prefix below that.
MOST_BITS = 24
#: Counters that are merged as one value; a counter is "none", "one" or "more".
BUCKET = 1 << 15
#: Conversation ids that are joined to one text before they are hashed.
JOINED_IDS = 50_000


def _cells(batch: pa.RecordBatch, bits: int) -> np.ndarray:
    """The counter of each digest in each row of the sketch."""
    halves = np.stack([batch.column(c).to_numpy().view(np.uint64) for c in ("one", "two")])
    return (halves >> np.uint64(64 - bits)).astype(np.int64) + (np.arange(2) << bits)[:, None]


def _counters(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """The sketch of one partition: bit arrays of the counters at one or more and of those at two or more."""
    counts = np.zeros(2 << bits, np.uint8)
    for batch in batches:
        cell, n = np.unique(_cells(batch, bits), return_counts=True)
        counts[cell] = np.minimum(counts[cell] + n, 2)
    for k, part in enumerate(counts.reshape(-1, min(BUCKET, len(counts)))):
        if part.any():
            yield pa.RecordBatch.from_arrays([pa.array([k]), *(pa.array([np.packbits(part >= n).tobytes()]) for n in (1, 2))], ["bucket", "once", "more"])


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counters at two or more, over all partitions."""
    sums: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for k, *both in zip(*(c.to_pylist() for c in batch.columns)):
            once, more = (np.frombuffer(x, np.uint8) for x in both)
            if k in sums:
                before, several = sums[k]
                once, more = before | once, several | more | (before & once)
            sums[k] = once, more
    if sums:
        yield pa.RecordBatch.from_arrays([pa.array(list(sums)), pa.array([more.tobytes() for _, more in sums.values()])], ["bucket", "more"])


def repeated_counters(digests: DataFrame, bits: int) -> np.ndarray:
    """The merged count-min sketch as a bit array: counters that two or more of the digests ``one, two`` have met."""
    parts = digests.select("one", "two").mapInArrow(partial(_counters, bits=bits), "bucket long, once binary, more binary")
    found = parts.repartition("bucket").mapInArrow(_merged, "bucket long, more binary").toArrow()
    width = min(BUCKET, 2 << bits)
    out = np.zeros(((2 << bits) // width, width // 8), np.uint8)
    for k, more in zip(found.column("bucket").to_pylist(), found.column("more").to_pylist()):
        out[k] = np.frombuffer(more, np.uint8)
    return out.ravel()


def _screened(batches: Iterator[pa.RecordBatch], bits: int, repeated: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How far each prefix is beyond the first one that is proven to be alone: 0 for it, -1 before it, 1 after it.

    Rows come sorted by conversation and depth.
    """
    last, was_alone = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        cell = _cells(batch, bits)
        # numpy packs the first of eight counters into the highest bit
        alone = ((repeated[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 0).any(axis=0)
        conv = batch.column("conv_id").to_numpy()
        first = np.concatenate(([conv[0] != last], conv[1:] != conv[:-1]))
        begin = np.maximum.accumulate(np.where(first, np.arange(len(conv)), 0))
        latest = np.maximum.accumulate(np.where(alone, np.arange(len(conv)), -1))
        # a conversation that began in the batch before carries its state over
        carried = (conv == last) & (begin == 0) & was_alone
        alone = (latest >= begin) | carried
        before = np.where(first, False, np.concatenate(([was_alone], alone[:-1])))
        last, was_alone = conv[-1], bool(alone[-1])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.where(alone, before.astype(np.int64), -1))], [*batch.schema.names, "beyond"])


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids of each digest in texts of bounded length; rows come sorted by digest and id."""
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(c).to_numpy() for c in ("one", "two")], axis=1)
        cuts = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(axis=1))))
        cuts = np.unique(np.concatenate((cuts, np.arange(0, len(keys), JOINED_IDS)))).astype(np.int32)
        ids = batch.column("conv_id")
        lists = pa.ListArray.from_arrays(pa.array(np.append(cuts, len(keys)).astype(np.int32)), ids.cast(pa.string()))
        at = pa.array(cuts)
        yield pa.RecordBatch.from_arrays([batch.column("one").take(at), batch.column("two").take(at), ids.take(at), pc.binary_join(lists, ",")], ["one", "two", "first", "ids"])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of all ids of each digest; rows come sorted by digest and first id."""
    key, state, out = None, None, []

    def rows(done: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x[k] for x in done], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.string()))], ["one", "two", "ends_sha256"])

    for batch in batches:
        for one, two, ids in zip(*(batch.column(c).to_pylist() for c in ("one", "two", "ids"))):
            if (one, two) == key:
                state.update(b"," + ids.encode())
                continue
            if key is not None:
                out.append((*key, state.hexdigest()))
            key, state = (one, two), hashlib.sha256(ids.encode())
        yield rows(out)
        out = []
    if key is not None:
        yield rows([(*key, state.hexdigest())])


def _ends(shared: DataFrame) -> DataFrame:
    """Per digest, the hash of the conversations that end there; a digest that many share is joined by several tasks."""
    ending = shared.where("depth = length").select("one", "two", "conv_id").repartitionByRange("one", "two", "conv_id").sortWithinPartitions("one", "two", "conv_id")
    texts = ending.mapInArrow(_joined_ids, "one long, two long, first long, ids string")
    return texts.repartition("one", "two").sortWithinPartitions("one", "two", "first").mapInArrow(_hashed, "one long, two long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of a conversation, from the empty one (depth 0) to whole conversations.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``; ``conversations``
    may add the ``conv_id`` of conversations without any turn.  Turns are ordered by ``turn``,
    NULL first, and equal ones by a hash of their content, so repeated rows are turns of their
    own.  A NULL role or text is empty.  Rows without a ``conv_id`` are left out, and without any
    conversation there is no node.

    Returns ``conv_id``, the smallest conversation that begins like this; ``depth`` in turns;
    ``parent_conv_id``, that of the beginning without its last turn; ``n_convs`` that begin like this;
    ``n_children``; ``n_leaves`` at or below the node; ``saved_tokens``, the bytes that a cache of
    the last turns at or below the node saves, and ``ends_sha256`` over the ids of the
    conversations that end here.  Needs ``spark.checkpoint.dir``.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.octet_length(text).cast("long").alias("bytes"),
        F.xxhash64(role, text).alias("one"), F.xxhash64(F.lit(1), text, role).alias("two"),
    )
    by_turn = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "one", "two")
    so_far = by_turn.rowsBetween(Window.unboundedPreceding, 0)
    numbered = hashed.withColumn("depth", F.row_number().over(by_turn).cast("long"))
    prefixes = checkpointed(numbered.select(
        "conv_id", "depth", "bytes", F.count(F.lit(1)).over(Window.partitionBy("conv_id")).alias("length"),
        *[F.bit_xor(F.xxhash64(c, "depth")).over(so_far).alias(c) for c in ("one", "two")],
    ))
    bits = min(max(prefixes.count() * 4, BUCKET).bit_length(), MOST_BITS)
    screen = partial(_screened, bits=bits, repeated=repeated_counters(prefixes, bits))
    screened = checkpointed(prefixes.mapInArrow(screen, "conv_id long, depth long, bytes long, length long, one long, two long, beyond long"))

    zero = F.lit(0).cast("long")
    root = [zero.alias("depth"), zero.alias("bytes"), "length", zero.alias("one"), zero.alias("two")]
    started = screened.where("depth = 1")
    shared = screened.where("beyond < 0").select("conv_id", "depth", "bytes", "length", "one", "two").unionByName(started.select("conv_id", *root))
    if conversations is not None:
        every = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        shared = shared.unionByName(every.join(started, "conv_id", "left_anti").withColumn("length", zero).select("conv_id", *root))
    shared = checkpointed(shared)

    key = ["one", "two"]
    nodes = checkpointed(shared.groupBy(*key).agg(
        F.min("conv_id").alias("owner"), F.min("depth").alias("depth"), F.count(F.lit(1)).alias("n"), F.max("bytes").alias("bytes"),
        F.count(F.when(F.col("depth") == F.col("length"), 1)).alias("ended"),
    ))
    owned = nodes.select(F.col("owner").alias("conv_id"), "depth", ((F.col("n") - 1) * F.col("bytes")).alias("saved"), (F.col("n") == F.col("ended")).alias("leaf"))
    upward = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    complete = F.col("depth") == F.col("length")
    members = checkpointed(shared.join(owned, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "length", *key, F.col("leaf").isNotNull().alias("owns"),
        # a conversation that goes on alone has a leaf of its own
        F.first(F.coalesce("leaf", F.lit(False)) | ~complete).over(upward).cast("long").alias("leaves"),
        F.sum(F.coalesce("saved", zero)).over(upward).alias("saved"),
        F.coalesce(F.lag(F.col("leaf").isNotNull()).over(upward), ~complete).alias("owns_next"),
        (F.lag("depth").over(upward).isNull() & ~complete).alias("alone_next"),
    ))
    below = members.groupBy(*key).agg(F.sum(F.col("owns_next").cast("long")).alias("n_children"), F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    # the first node that a conversation owns hangs below a node that may be another's
    tops = members.where("owns_next AND (alone_next OR NOT owns)").select("conv_id", (F.col("depth") + 1).alias("depth"), "length", "alone_next", *key)
    smallest = nodes.where("depth = 0").select("owner").first()
    under_root = tops.where("depth = 1").withColumn("parent_conv_id", F.lit(smallest and smallest.owner).cast("long"))
    deeper = tops.where("depth > 1").join(nodes.select(*key, F.col("owner").alias("parent_conv_id")), key)
    tops = checkpointed(under_root.drop(*key).unionByName(deeper.drop(*key)))

    no_end, own_end = F.sha2(F.lit(""), 256), F.sha2(F.col("conv_id").cast("string"), 256)
    grouped = nodes.join(below, key).join(_ends(shared), key, "left").withColumnRenamed("owner", "conv_id")
    grouped = grouped.join(tops.select("conv_id", "depth", "parent_conv_id"), ["conv_id", "depth"], "left").select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")).alias("parent_conv_id"),
        F.col("n").alias("n_convs"), "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", no_end).alias("ends_sha256"),
    )
    single = screened.where("beyond > 0").select("conv_id", "depth", "length", F.col("conv_id").alias("parent_conv_id"))
    single = single.unionByName(tops.where("alone_next").select(*single.columns))
    one = F.lit(1).cast("long")
    return grouped.unionByName(single.select(
        "conv_id", "depth", "parent_conv_id", one.alias("n_convs"), (~complete).cast("long").alias("n_children"), one.alias("n_leaves"),
        zero.alias("saved_tokens"), F.when(complete, own_end).otherwise(no_end).alias("ends_sha256"),
    ))
