"""Near-duplicate documents by min-max hashing of word shingles.

Every permutation of the shingle hashes gives two signature values, the
smallest and the largest, so half as many hash evaluations fill a signature.
Documents that agree in one band of the signature become candidates.  Links
are then confirmed on the full shingle sets:

1. Documents with the same shingle set form a class; one stands for it.
2. In each band bucket, members pair up with the bucket's most central member
   (the one that shares the most buckets), never with each other.
3. Candidates fall into groups.  A group is compared exactly inside one task;
   a large group is split into blocks that share its central member.
4. Documents that the main part of a split group has not absorbed are compared
   with the other blocks in which a document shares one of their rarest shingles.
   Two similar sets always do, while a passage that many documents have in
   common is not among the rarest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.llm.words import mix, span_hashes, text_blocks
from bankmart.operators.graph import connected_components
from bankmart.sources.store import checkpointed

BANDS, ROWS = 32, 5
#: Documents of a candidate group that one task compares; larger groups are split.
BLOCK_DOCUMENTS = 1000
#: Candidates whose signatures agree less than this are five standard errors below a similarity of 0.8.
LEAST_AGREEMENT = 0.6
#: Shingles are ranked by how often any shingle with the same first bits occurs.
RANK_BITS = 20

_SEEDS = np.random.default_rng(7).integers(1, 1 << 63, BANDS * ROWS // 2, dtype=np.uint64) | np.uint64(1)


def shingle_sets(column: pa.Array, words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each block of texts: distinct shingle hashes, text after text, and how many each text has.

    A shingle is ``words`` consecutive words without regard to the case of A-Z;
    a shorter text that has a word is one shingle.
    """
    for block in text_blocks(column):
        start, end, first = block.words()
        h = span_hashes(block.data, start, end, fold=True)
        n = np.diff(first)
        doc = np.repeat(np.arange(block.rows), n)
        left = first[1:][doc] - np.arange(len(h))
        shingle = np.zeros(len(h), np.uint64)
        for k in range(words):
            # a text with fewer words keeps the positions beyond its end at zero
            inside = left > k
            shingle = mix(shingle * _SEEDS[k] + np.where(inside, np.roll(h, -k), np.uint64(0)))
        kept = (left >= words) | ((n[doc] < words) & (left == n[doc]))
        shingle, doc = shingle[kept], doc[kept]
        order = np.lexsort((shingle, doc))
        shingle, doc = shingle[order], doc[order]
        new = np.ones(len(doc), bool)
        new[1:] = (shingle[1:] != shingle[:-1]) | (doc[1:] != doc[:-1])
        yield shingle[new], np.bincount(doc[new], minlength=block.rows)


def _signatures(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Set size, set identity, sketch (a byte of each signature value) and band keys of every document."""
    for batch in batches:
        at = 0
        for values, sizes in shingle_sets(batch.column(1), words):
            full = np.flatnonzero(sizes)
            begin = (np.cumsum(sizes) - sizes)[full]
            signature = np.zeros((len(sizes), BANDS * ROWS), np.uint64)
            identity = np.zeros((2, len(sizes)), np.uint64)
            if full.size:
                identity[0, full] = np.add.reduceat(mix(values), begin)
                identity[1, full] = np.add.reduceat(mix(values ^ _SEEDS[0]), begin)
                for k, seed in enumerate(_SEEDS):
                    permuted = values * seed
                    signature[full, k] = np.minimum.reduceat(permuted, begin)
                    signature[full, k + len(_SEEDS)] = np.maximum.reduceat(permuted, begin)
            bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(sizes), BANDS))
            for k in range(ROWS):
                bands = mix(bands + signature[:, k::ROWS])
            sketch = (mix(signature) & np.uint64(255)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(at, len(sizes)),
                    pa.array(sizes, pa.int64()),
                    pa.array(identity[0].view(np.int64)),
                    pa.array(identity[1].view(np.int64)),
                    pa.array([row.tobytes() for row in sketch], pa.binary()),
                    pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel().view(np.int64)),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "sketch", "bands"],
            )
            at += len(sizes)


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose sketches agree often enough."""
    for batch in batches:
        one, two = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, BANDS * ROWS) for k in (2, 3))
        yield batch.select([0, 1]).filter(pa.array((one == two).mean(axis=1) >= LEAST_AGREEMENT))


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Replace the last column, a text, by its shingle set."""
    for batch in batches:
        at = 0
        for values, sizes in shingle_sets(batch.column(batch.num_columns - 1), words):
            ends = np.cumsum(sizes)
            sets = pa.array([values[e - n : e].tobytes() for e, n in zip(ends, sizes)], pa.binary())
            part = batch.slice(at, len(sizes))
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], sets], [*part.schema.names[:-1], "shingles"])
            at += len(sizes)


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect exactly the sets reachable from each other by a similarity of ``percent`` or more.

    One set after another is compared with all others, but sets that already
    belong to the largest connected part need not be asked.
    """
    n = len(sets)
    size = np.fromiter(map(len, sets), np.int64, n)
    begin = np.cumsum(size) - size
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(int(token.max()) + 1, bool)
    part, links = np.arange(n), []
    waiting = np.ones(n, bool)
    asked = waiting
    while asked.any():
        x = int(asked.argmax())
        waiting[x] = False
        own = token[begin[x] : begin[x] + size[x]]
        marked[own] = True
        shared = np.add.reduceat(marked[token].astype(np.int64), begin)
        marked[own] = False
        for y in np.flatnonzero((100 * shared >= percent * (size + size[x] - shared)) & (part != part[x])):
            if part[y] != part[x]:
                links.append((x, int(y)))
                part[part == part[y]] = part[x]
        asked = waiting & (part != np.bincount(part).argmax())
    return links


def _links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links inside each block; rows come sorted by block, the most central document first."""

    def found(rows: pa.Table) -> pa.RecordBatch:
        ids = rows.column("doc_id").combine_chunks()
        sets = [np.frombuffer(x, np.uint64) for x in rows.column("shingles").to_pylist()]
        links = spanning_links(sets, percent) if len(sets) > 1 else []
        src, dst = (pa.array([x[k] for x in links], pa.int64()) for k in (0, 1))
        return pa.RecordBatch.from_arrays([ids.take(src), ids.take(dst)], ["src", "dst"])

    held: list[pa.RecordBatch] = []
    key = None
    for batch in batches:
        keys = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()], axis=1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if held and tuple(keys[a]) != key:
                yield found(pa.Table.from_batches(held))
                held = []
            key = tuple(keys[a])
            held.append(batch.slice(a, b - a))
    if held:
        yield found(pa.Table.from_batches(held))


def _confirmed(docs: DataFrame, blocks: DataFrame, words: int, percent: int) -> DataFrame:
    """Exact links ``src, dst`` inside the blocks ``doc_id, group, block, rank``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    placed = blocks.join(docs, "doc_id").select("group", "block", "rank", "doc_id", "text")
    sets = placed.mapInArrow(partial(_sets, words=words), f"group long, block long, rank long, doc_id {id_type}, shingles binary")
    dealt = sets.repartition("group", "block").sortWithinPartitions("group", "block", F.desc("rank"), "doc_id")
    return dealt.mapInArrow(partial(_links, percent=percent), f"src {id_type}, dst {id_type}")


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles of a partition begin with the same ``RANK_BITS`` bits."""
    counts = np.zeros(1 << RANK_BITS, np.int64)
    for batch in batches:
        values = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64)
        counts += np.bincount((values >> np.uint64(64 - RANK_BITS)).view(np.int64), minlength=len(counts))
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["cell", "n"])


def _rarest(batches: Iterator[pa.RecordBatch], percent: int, frequency: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The shingles of each set by which it meets every similar set.

    Of two similar sets, the larger one has a shingle among its first
    ``n - percent / 100 * n + 1`` in a common order that is also among the still
    fewer ``first`` ones of the smaller set.
    """
    for batch in batches:
        rows, tokens, sizes, first = [], [], [], []
        for k, value in enumerate(batch.column(1)):
            values = np.frombuffer(value.as_py(), np.uint64)
            n = len(values)
            often = frequency[(values >> np.uint64(64 - RANK_BITS)).view(np.int64)]
            order = np.lexsort((values, often))[: n + percent * n // -100 + 1]
            place = np.flatnonzero(often[order] > 1)
            rows.append(np.full(len(place), k))
            tokens.append(values[order[place]])
            sizes.append(np.full(len(place), n))
            first.append(place <= n + 2 * percent * n // -(100 + percent))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(np.concatenate(rows))),
                    pa.array(np.concatenate(tokens).view(np.int64)),
                    pa.array(np.concatenate(sizes)),
                    pa.array(np.concatenate(first)),
                ],
                ["doc_id", "token", "n", "first"],
            )


def _similar(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose shingle sets are similar."""
    for batch in batches:
        kept = []
        for pair in zip(batch.column(2), batch.column(3)):
            one, two = (np.frombuffer(x.as_py(), np.uint64) for x in pair)
            shared = len(np.intersect1d(one, two, assume_unique=True))
            kept.append(100 * shared >= percent * (len(one) + len(two) - shared))
        yield batch.select([0, 1]).filter(pa.array(kept, pa.bool_()))


def _asked(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links between each block and the documents that ask it, one for each part; rows come sorted by block, its members first."""
    key, ids, parts, sets, known = None, [], [], [], None
    for batch in batches:
        src, dst = [], []
        for group, block, ask, part, doc_id, value in zip(*(c.to_pylist() for c in batch.columns)):
            if (group, block) != key:
                key, ids, parts, sets, known = (group, block), [], [], [], None
            own = np.frombuffer(value, np.uint64)
            if not ask:
                ids.append(doc_id)
                parts.append(part)
                sets.append(own)
                continue
            if known is None:
                size = np.fromiter(map(len, sets), np.int64, len(sets))
                known, token = np.unique(np.concatenate(sets), return_inverse=True)
            marked = np.zeros(len(known), bool)
            marked[np.searchsorted(known, np.intersect1d(known, own, assume_unique=True))] = True
            shared = np.add.reduceat(marked[token].astype(np.int64), np.cumsum(size) - size)
            alike = np.flatnonzero(100 * shared >= percent * (size + len(own) - shared))
            linked = {parts[y]: ids[y] for y in alike if parts[y] != part}
            src += [doc_id] * len(linked)
            dst += linked.values()
        yield pa.RecordBatch.from_arrays([pa.array(x, batch.column(4).type) for x in (src, dst)], ["src", "dst"])


def _parts(split: DataFrame, links: DataFrame) -> DataFrame:
    """``split`` with the linked part of each document and whether it is outside its group's largest part."""
    parts = split.join(connected_components(links), F.col("doc_id") == F.col("node"), "left")
    parts = checkpointed(parts.select(*split.columns, F.xxhash64(F.coalesce("component", "doc_id")).alias("part")))
    largest = parts.groupBy("group", "part").count().groupBy("group").agg(F.max(F.struct("count", "part")).alias("largest"))
    return checkpointed(parts.join(largest, "group").select(*parts.columns, (F.col("part") != F.col("largest.part")).alias("ask")))


def _remaining_links(docs: DataFrame, split: DataFrame, links: DataFrame, words: int, percent: int) -> DataFrame:
    """``links`` and those that they lack between the blocks of the groups ``doc_id, group, block``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    parts = _parts(split, links)
    if not parts.where("ask").limit(1).count():
        return links
    texts = docs.join(split.select("doc_id"), "doc_id").select("doc_id", "text")
    sets = checkpointed(texts.mapInArrow(partial(_sets, words=words), f"doc_id {id_type}, shingles binary").where("length(shingles) > 0"))
    counted = sets.select("shingles").mapInArrow(_frequencies, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(1 << RANK_BITS, np.int64)
    frequency[counted.column("cell").to_numpy()] = counted.column("n").to_numpy()
    tokens = checkpointed(
        sets.mapInArrow(partial(_rarest, percent=percent, frequency=frequency), f"doc_id {id_type}, token long, n long, first boolean")
    )

    # most copies join their part here, so that they need not ask for each other below
    leaders = tokens.where("first").groupBy("token").agg(F.max(F.struct("n", "doc_id")).alias("leader"))
    asking = tokens.join(parts.where("ask").select("doc_id"), "doc_id").join(leaders, "token")
    shared = asking.where("doc_id <> leader.doc_id").groupBy("doc_id", F.col("leader.doc_id").alias("leader")).count()
    pairs = shared.groupBy("doc_id").agg(F.max(F.struct("count", "leader")).alias("best")).select(F.col("doc_id").alias("src"), F.col("best.leader").alias("dst"))
    found = (
        pairs.join(sets.select(F.col("doc_id").alias("src"), F.col("shingles").alias("one")), "src")
        .join(sets.select(F.col("doc_id").alias("dst"), F.col("shingles").alias("two")), "dst")
        .select("src", "dst", "one", "two")
        .mapInArrow(partial(_similar, percent=percent), f"src {id_type}, dst {id_type}")
    )
    links = checkpointed(links.unionByName(found))

    parts = _parts(split, links)
    placed = tokens.join(parts, "doc_id")
    holders = placed.groupBy("group", "token", F.col("block").alias("other")).agg(
        F.max("first").alias("any_first"), F.min("part").alias("low"), F.max("part").alias("high")
    )
    visits = (
        placed.where("ask")
        .join(holders, ["group", "token"])
        .where("block <> other and (first or any_first) and (low <> part or high <> part)")
        .select("group", F.col("other").alias("block"), "ask", "part", "doc_id")
        .distinct()
    )
    visits = checkpointed(visits)
    members = parts.join(visits.select("group", "block").distinct(), ["group", "block"]).withColumn("ask", F.lit(False))
    rows = visits.unionByName(members.select(*visits.columns)).join(sets, "doc_id").select(*visits.columns, "shingles")
    dealt = rows.repartition("group", "block").sortWithinPartitions("group", "block", "ask")
    return checkpointed(links.unionByName(dealt.mapInArrow(partial(_asked, percent=percent), f"src {id_type}, dst {id_type}")))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id, n_shingles, component_id, kept``: the smallest id reachable over
    links, and whether the document is that one.  A NULL, empty or blank text has
    no shingles and links with nothing.  Rows without an id are left out; rows
    that repeat an id count as one document with linked texts.

    Two documents of similarity 0.8 miss each other in all bands with a
    probability of 3e-6.  They are also missed if each bucket that they share has a
    central member unlike both, which takes many documents with much text in common.
    Needs ``spark.checkpoint.dir``.
    """
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed = checkpointed(
        docs.mapInArrow(
            partial(_signatures, words=words),
            f"doc_id {id_type}, n_shingles long, set_a long, set_b long, sketch binary, bands array<long>",
        ).withColumn("row", F.monotonically_increasing_id())
    )
    same = ["set_a", "set_b"]
    first = F.min(F.struct("doc_id", "row")).alias("first")
    classes = signed.where("n_shingles > 0").groupBy(*same).agg(first).select(*same, "first.*").withColumnRenamed("doc_id", "first_id")
    representatives = checkpointed(signed.join(classes.select("row"), "row").select("doc_id", "sketch", "bands"))

    banded = representatives.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = checkpointed(banded.join(shared, "band"))
    central = members.groupBy("doc_id").agg(F.sum("members").alias("rank"))
    leaders = members.join(central, "doc_id").groupBy("band").agg(F.max(F.struct("rank", "doc_id")).alias("leader"))
    pairs = members.join(leaders, "band").select("doc_id", F.col("leader.doc_id").alias("leader")).where("doc_id <> leader").distinct()
    sketches = representatives.select("doc_id", "sketch")
    candidates = (
        pairs.join(sketches, "doc_id")
        .join(sketches.select(F.col("doc_id").alias("leader"), F.col("sketch").alias("leader_sketch")), "leader")
        .select("doc_id", "leader", "sketch", "leader_sketch")
        .mapInArrow(_agreeing, f"src {id_type}, dst {id_type}")
    )

    # stored first: a task that compares sketches and finds components at once keeps twice as many Python workers
    grouped = connected_components(checkpointed(candidates)).withColumnRenamed("node", "doc_id").join(central, "doc_id")
    sizes = grouped.groupBy("component").agg(F.count(F.lit(1)).alias("size"), F.max(F.struct("rank", "doc_id")).alias("center"))
    placed = checkpointed(
        grouped.join(sizes, "component").select(
            "doc_id",
            F.xxhash64("component").alias("group"),
            "rank",
            F.ceil(F.col("size") / BLOCK_DOCUMENTS).alias("blocks"),
            (F.col("doc_id") == F.col("center.doc_id")).alias("is_center"),
        )
    )
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    own_block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    blocks = (
        placed.where("not is_center")
        .select("doc_id", "group", own_block.alias("block"), "rank")
        .unionByName(placed.where("is_center").select("doc_id", "group", every_block.alias("block"), "rank"))
    )
    links = checkpointed(_confirmed(docs, blocks, words, percent))
    split = placed.where("blocks > 1").select("doc_id", "group", own_block.alias("block"))
    if split.limit(1).count():
        links = _remaining_links(docs, split, links, words, percent)

    linked = connected_components(links)
    reached = classes.join(linked, F.col("first_id") == F.col("node"), "left")
    reached = reached.select(*same, F.coalesce("component", "first_id").alias("component_id"))
    return signed.join(reached, same, "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"),
    )


def near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` over shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"), words=4)
