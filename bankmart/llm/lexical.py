"""Ranked lexical search that reads the documents as they are, without an index of them.

The terms of all items form one Aho-Corasick automaton, which Spark sends to the
tasks.  Each term is guarded by a boundary on both sides, so it never matches
inside a longer one.  A first scan counts how many documents hold each term; a
second one scores every document against all items at once and keeps the best of
each task.  Many items are handled in blocks of bounded size, with two scans each.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankmart.llm.words import Block, ranges, text_blocks, worker_state
from bankmart.sources.store import checkpointed

#: A term is a run of digits, letters and characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Bytes of item terms in one automaton; more items are searched block by block.
AUTOMATON_BYTES = 16 << 20
#: Partial scores that a task holds at a time.
SCORES = 4_000_000

_IN_TERM = np.zeros(256, bool)
_IN_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_FOLDED = np.where(_IN_TERM, np.arange(256), 0x20).astype(np.uint8)
_FOLDED[0x41:0x5B] += 0x20
_FOUND = np.dtype([("end", np.int64), ("term", np.int64)])


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id, term, repeats``: how often each term occurs in the texts of an item."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = items.select("item_id", "text").distinct().select("item_id", F.explode(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0))).alias("term"))
    return terms.groupBy("item_id", "term").agg(F.count(F.lit(1)).alias("repeats"))


def automaton(terms: list[str]) -> ahocorasick.Automaton:
    """Finds the UTF-8 bytes of whole terms, read as Latin-1, between two spaces; a match gives the term's position."""
    found = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for k, term in enumerate(terms):
        found.add_word(f" {term.encode().decode('latin-1')} ", k)
    found.make_automaton()
    return found


def count_terms(block: Block, machine: ahocorasick.Automaton, terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """How many terms each text has, and for every text and item term in it: the text, the term and how often it occurs."""
    start, _ = block.runs(_IN_TERM[block.data])
    length = np.diff(np.searchsorted(start, block.offsets))
    guarded = np.insert(_FOLDED[block.data], block.offsets, 0x20)
    found = np.fromiter(machine.iter(guarded.tobytes().decode("latin-1")), _FOUND) if terms else np.empty(0, _FOUND)
    text = np.searchsorted(block.offsets + np.arange(len(block.offsets)), found["end"]) - 1
    pair, times = np.unique(text * terms + found["term"], return_counts=True)
    return length, pair // max(terms, 1), pair % max(terms, 1), times


def _machine(terms: list[str]) -> ahocorasick.Automaton:
    key = hashlib.sha256("\0".join(terms).encode()).hexdigest()
    return worker_state(f"terms {key}", partial(automaton, terms))


def _statistics(batches: Iterator[pa.RecordBatch], terms: list[str]) -> Iterator[pa.RecordBatch]:
    """Documents of the partition that hold each term; entry -1 has those with any term, entry -2 the length of all."""
    machine, held = _machine(terms), np.zeros(len(terms), np.int64)
    texts = total = 0
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            length, _, term, _ = count_terms(block, machine, len(terms))
            held += np.bincount(term, minlength=len(terms))
            texts, total = texts + np.count_nonzero(length), total + int(length.sum())
    used = np.flatnonzero(held)
    yield pa.RecordBatch.from_arrays([pa.array([-1, -2, *used]), pa.array([texts, total, *held[used]])], ["term", "n"])


def highest(item: np.ndarray, score: np.ndarray, doc: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each item, equal ones by ascending document."""
    order = np.lexsort((doc, -score, item))
    item, score, doc = item[order], score[order], doc[order]
    kept = np.arange(len(item)) - np.searchsorted(item, item) < k
    return item[kept], score[kept], doc[kept]


def _ranked(
    batches: Iterator[pa.RecordBatch], terms: list[str], items: pa.Array, begin: np.ndarray, holders: np.ndarray, weights: np.ndarray, documents: int, length: int, k: int
) -> Iterator[pa.RecordBatch]:
    """The best documents of the partition for each item.

    ``holders`` lists the items of each term, from ``begin[term]`` on, and ``weights`` the
    term's weight in each of them.
    """
    machine, width = _machine(terms), len(items)
    best = tuple(np.empty(0, np.int64) for _ in range(3))
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for block in text_blocks(batch.column(1)):
            own, text, term, times = count_terms(block, machine, len(terms))
            if not len(text):
                continue
            size = 25 + 75 * own[text] * documents // length
            value = 1_000_000_000 * times // (1000 * times + 8 * size)
            # texts in groups whose scores fit into memory
            many = np.diff(begin)[term]
            fresh = np.concatenate(([True], text[1:] != text[:-1]))
            group = np.cumsum(many + fresh * width) // SCORES
            group = group[np.flatnonzero(fresh)][np.cumsum(fresh) - 1]
            cuts = [0, *(np.flatnonzero(group[1:] != group[:-1]) + 1), len(group)]
            for a, b in zip(cuts, cuts[1:]):
                texts, place = np.unique(text[a:b], return_inverse=True)
                at = ranges(begin[term[a:b]], many[a:b])
                added = np.repeat(value[a:b], many[a:b]) * weights[at]
                cell = np.repeat(place * width, many[a:b]) + holders[at]
                # sums of doubles are exact below 2**53, so the upper and lower bits are added apart
                high, low = (np.bincount(cell, part, len(texts) * width).astype(np.int64) for part in (added >> 24, added & 0xFFFFFF))
                score = ((high << 24) + low).reshape(-1, width)
                least = np.ones(width, np.int64) if len(texts) <= k else np.maximum(np.partition(score, len(texts) - k, axis=0)[len(texts) - k], 1)
                row, item = np.nonzero(score >= least)
                new = item, score[row, item], ids[block.first + texts[row]]
                best = highest(*map(np.concatenate, zip(best, new)), k)
    yield pa.RecordBatch.from_arrays([items.take(pa.array(best[0])), pa.array(best[2]), pa.array(best[1])], ["item_id", "doc_id", "score"])


def _search_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The best documents of every task for ``items``, given by their ``item_id, term, repeats``."""
    wanted = items.toArrow()
    coded = wanted.column("term").combine_chunks().dictionary_encode()
    terms, term = coded.dictionary.to_pylist(), coded.indices.to_numpy()
    owner = wanted.column("item_id").combine_chunks().dictionary_encode("encode")
    counted = docs.mapInArrow(partial(_statistics, terms=terms), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = dict(zip(*(counted.column(c).to_pylist() for c in ("term", "n"))))
    n = counts.get(-1, 0)
    weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * counts.get(t, 0) + 1))) for t in range(len(terms))], np.int64)
    order = np.argsort(term, kind="stable")
    begin = np.concatenate(([0], np.cumsum(np.bincount(term, minlength=len(terms)))))
    scored = partial(
        _ranked, terms=terms, items=owner.dictionary, begin=begin, holders=owner.indices.to_numpy()[order].astype(np.int64),
        weights=(weight[term] * wanted.column("repeats").to_numpy())[order], documents=n, length=max(counts.get(-2, 0), 1), k=k,
    )
    return docs.mapInArrow(scored, f"item_id {items.schema['item_id'].dataType.simpleString()}, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id, rank, doc_id, score``.

    ``docs`` needs ``doc_id`` (a whole number) and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are ignored.  Terms are compared without regard to the case of A-Z.
    A term's weight falls with the number of documents that hold it, and its occurrences
    count less and less the more there are and the longer the document is.  All scores are
    whole numbers, so the result doesn't depend on the order of the work.

    Only documents that share a term with the item are returned; equal scores are ranked by
    ascending ``doc_id``.  A NULL text has no terms.  Documents without an id are left out, and
    rows that repeat an id are documents of their own.  Items that repeat an id put their
    different texts together, and a NULL ``item_id`` is an id like any other.
    Needs ``spark.checkpoint.dir``.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    terms = checkpointed(item_terms(items))
    size = terms.agg(F.sum(F.octet_length("term") + 16)).first()[0] or 0
    blocks = -(-size // AUTOMATON_BYTES)
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = [_search_block(docs, terms.where(block == b), k) for b in range(blocks)]
    if not found:
        return terms.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return reduce(DataFrame.unionByName, found).withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def search_benchmark_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 ``documents`` that share most with each item of ``benchmark``."""
    docs, items = (spark.read.parquet(f"{source_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return ranked_search(docs, items)
