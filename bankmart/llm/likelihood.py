"""Language-model scores: marginal likelihood over all segmentations into subwords.

The model draws subword pieces independently until it draws an end mark.  A
word can be cut into pieces in many ways; a forward recursion in log space sums
over all of them.  Piece probabilities start from the scores of an existing
vocabulary and are re-estimated on the words of the training documents.
"""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.llm.words import HashTable, WordCache, by_width, mix, padded, span_hashes, spans, text_blocks, worker_state
from bankmart.sources.store import checkpointed

#: Words that are frequent enough to be among this many are looked up in each task; the others are joined.
FREQUENT_WORDS = 1 << 18
ROUNDS = 2
#: Weight, in pieces, of the existing scores against the training documents.
PRIOR_PIECES = 10_000.0

_SPREAD = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9FB21C651E98DF25)
_NONE = -1e300


def _piece_key(piece: bytes) -> int:
    key = 0
    for b in piece:
        key = (key * int(_STEP) + int(_SPREAD[b])) % (1 << 64)
    return key


@dataclass
class Lattice:
    """Subword pieces with natural log probabilities; ids 0-255 are single bytes, a fallback for any text."""

    table: HashTable
    longest: int
    log_p: np.ndarray

    @staticmethod
    def load(model_file: str) -> Lattice:
        """The pieces of a sentencepiece vocabulary, whose scores are merge ranks: Zipf's law makes them probabilities."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        usual = lambda i: not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or "▁" in model.id_to_piece(i)[1:])
        ids = [i for i in range(len(model)) if usual(i)]
        pieces = [model.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        ranks = np.array([-model.get_score(i) for i in ids])
        weight = np.concatenate((np.full(256, 1e-7), 1 / (ranks + 10)))
        table = HashTable(np.array([_piece_key(p) for p in pieces], np.uint64), np.arange(256, 256 + len(ids)))
        return Lattice(table, max(map(len, pieces)), np.log(weight / weight.sum()))

    def _edges(self, text: np.ndarray) -> list[np.ndarray]:
        """For each piece length, the piece that starts at each position (-1: none)."""
        key, found = np.zeros(text.shape, np.uint64), []
        for n in range(1, min(self.longest, text.shape[1]) + 1):
            key = key[:, : text.shape[1] - n + 1] * _STEP + _SPREAD[text[:, n - 1 :]]
            found.append(self.table.find(key))
        return found

    def _forward(self, text: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
        """Log probability of each prefix, summed over its segmentations."""
        log_p = np.append(self.log_p, _NONE)
        prefix = np.full((len(text), text.shape[1] + 1), _NONE)
        prefix[:, 0] = 0
        for end in range(1, text.shape[1] + 1):
            ways = [prefix[:, end - 1] + log_p[text[:, end - 1]]]
            ways += [prefix[:, end - n] + log_p[edges[n - 1][:, end - n]] for n in range(1, min(len(edges), end) + 1)]
            ways = np.stack(ways)
            top = ways.max(axis=0)
            prefix[:, end] = top + np.log(np.exp(ways - top).sum(axis=0))
        return prefix

    def score(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Log probability of each word with the space before it."""
        out = np.zeros(len(start))
        for text, length, at in self._words(data, start, end):
            out[at] = self._forward(text, self._edges(text))[np.arange(len(at)), length]
        return out

    def expect(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words, over all segmentations."""
        total = np.zeros(len(self.log_p) + 1)
        log_p = np.append(self.log_p, _NONE)
        for text, length, at in self._words(data, start, end):
            edges = self._edges(text)
            prefix = self._forward(text, edges)
            rows, width = np.arange(len(at)), text.shape[1]
            suffix = np.full((len(at), width + 1), _NONE)
            suffix[rows, length] = 0
            whole = prefix[rows, length]
            for begin in range(width - 1, -1, -1):
                tokens = [text[:, begin].astype(np.int64)] + [edges[n - 1][:, begin] for n in range(1, min(len(edges), width - begin) + 1)]
                ways = np.stack([log_p[t] + suffix[:, begin + max(k, 1)] for k, t in enumerate(tokens)])
                top = ways.max(axis=0)
                suffix[:, begin] = np.where(begin < length, top + np.log(np.exp(ways - top).sum(axis=0)), suffix[:, begin])
                share = np.exp(np.minimum(ways + prefix[:, begin] - whole, 0)) * (weight[at] * (begin < length))
                total += np.bincount(np.stack(tokens).ravel() % len(total), share.ravel(), len(total))
        return total[:-1]

    @staticmethod
    def _words(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        lower = np.arange(256, dtype=np.uint8)
        lower[65:91] += 32
        for width, group in by_width(end - start):
            for at in np.array_split(group, -(-len(group) * width // 200_000)):
                length = end[at] - start[at]
                text = np.full((len(at), width + 1), 32, np.uint8)
                text[:, 1:] = lower[padded(data, start[at], length, width)]
                yield text, length + 1, at


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each block of texts with their counts."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    for batch in batches:
        for block in text_blocks(batch.column(0), 4 << 20):
            start, end, _ = block.words()
            h, first, count = np.unique(span_hashes(block.data, start, end, fold=True), return_index=True, return_counts=True)
            words = spans(lower[block.data], start[first], end[first])
            yield pa.RecordBatch.from_arrays([pa.array(h.view(np.int64)), words, pa.array(count)], ["hash", "word", "n"])


def _expect(batches: Iterator[pa.RecordBatch], lattice: Broadcast) -> Iterator[pa.RecordBatch]:
    """Expected pieces of one partition of the distinct words."""
    total = np.zeros(len(lattice.value.log_p))
    for batch in batches:
        counts = batch.column(1).to_numpy().astype(float)
        for block in text_blocks(batch.column(0)):
            start, end, _ = block.words()
            total += lattice.value.expect(block.data, start, end, counts[block.first : block.first + block.rows])
    piece = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(total[piece])], ["piece", "expected"])


def _score_texts(batches: Iterator[pa.RecordBatch], lattice: Broadcast, frequent: Broadcast, run: str) -> Iterator[pa.RecordBatch]:
    """For each text one row with its sums, and one row for each of its words that is not a frequent one.

    ``row`` ties them together; ``hash`` is the word, or for the sums a value
    that spreads them over the partitions of the join.
    """
    keys, counts = frequent.value
    cache, row = worker_state(run, lambda: WordCache(1, 1 << 21, np.float64)), TaskContext.get().partitionId() << 33
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            start, end, first = block.words()
            h = span_hashes(block.data, start, end, fold=True)
            likely = cache.rows(h, lambda at: lattice.value.score(block.data, start[at], end[at])[:, None])[:, 0]
            slot = np.minimum(np.searchsorted(keys, h), max(len(keys) - 1, 0))
            found = keys[slot] == h if len(keys) else np.zeros(len(h), bool)
            doc = np.repeat(np.arange(block.rows), np.diff(first))
            add = lambda rows, values: np.bincount(rows, values, block.rows)
            logs = np.log10(counts[slot[found]] + 1.0) if found.any() else np.zeros(0)
            rows = np.arange(row, row + block.rows)
            row += block.rows
            rare, tf = np.unique(np.stack((doc[~found].astype(np.uint64), h[~found])), axis=1, return_counts=True) if (~found).any() else (np.zeros((2, 0), np.uint64), np.zeros(0, np.int64))
            nothing = np.zeros(len(tf))
            columns = {
                "row": np.concatenate((rows, rows[rare[0].astype(np.int64)])),
                "hash": np.concatenate((mix(rows.astype(np.uint64)), rare[1])).view(np.int64),
                "tf": np.concatenate((np.zeros(block.rows, np.int64), tf)),
                "words": np.concatenate((np.diff(first), nothing.astype(np.int64))),
                "known": np.concatenate((add(doc[found], None), nothing.astype(np.int64))),
                "logs": np.concatenate((add(doc[found], logs), nothing)),
                "likely": np.concatenate((add(doc, likely), nothing)),
            }
            ids = pa.concat_arrays([batch.column(0).slice(block.first, block.rows), pa.nulls(len(tf), batch.schema.types[0])])
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns.values())], ["doc_id", *columns])


def likelihood(docs: DataFrame, training: DataFrame, model_file: str) -> DataFrame:
    """Score every text of ``docs`` (``doc_id, text``) with a model of the texts of ``training``.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.
    Tokens are words without regard to the case of A-Z, and one end mark for each
    text.  ``base_score`` adds log10 of (count + 1) / (N + V + 1) over the tokens;
    ``score`` is the subword model's log10 probability.  A NULL or empty text is
    just its end mark.  Needs ``spark.checkpoint.dir``.
    """
    spark = docs.sparkSession
    context = spark.sparkContext
    counted = training.select("text").mapInArrow(_count_words, "hash long, word string, n long")
    types = checkpointed(counted.groupBy("hash", "word").agg(F.sum("n").alias("n")))
    texts = training.count()
    size = F.floor(8 * F.log2("n"))
    sizes = sorted(types.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("types"), F.sum("n").alias("tokens")).collect(), reverse=True)
    words, distinct = sum(r.tokens for r in sizes), sum(r.types for r in sizes)
    total, vocabulary = words + texts, distinct + (texts > 0)

    # whole size classes from the top, so that no more than FREQUENT_WORDS words are collected
    held, least = 0, math.inf
    for r in sizes:
        held += r.types
        if held > FREQUENT_WORDS:
            break
        least = r.size
    frequent = types.where(size >= F.lit(least)).select("hash", "n").toPandas()
    keys = frequent["hash"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    frequent = context.broadcast((keys[order], frequent["n"].to_numpy(np.int64)[order]))

    lattice = Lattice.load(model_file)
    prior = np.exp(lattice.log_p)
    log_end = math.log(0.001)
    for _ in range(ROUNDS if words else 0):
        expected = types.select("word", "n").mapInArrow(partial(_expect, lattice=context.broadcast(lattice)), "piece long, expected double")
        found = expected.groupBy("piece").agg(F.sum("expected").alias("expected")).toPandas()
        weight = PRIOR_PIECES * prior
        weight[found["piece"].to_numpy()] += found["expected"].to_numpy()
        pieces = weight.sum() + texts
        lattice = Lattice(lattice.table, lattice.longest, np.log(weight / pieces))
        log_end = math.log(texts / pieces)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(
        partial(_score_texts, lattice=context.broadcast(lattice), frequent=frequent, run=uuid.uuid4().hex),
        f"doc_id {id_type}, row long, hash long, tf long, words long, known long, logs double, likely double",
    )
    n = F.coalesce("n", F.lit(0))
    rare = types.where(size < F.lit(least)).select("hash", "n") if least < math.inf else types.select("hash", "n")
    sums = scored.join(rare, "hash", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.sum("words").alias("words"),
        F.sum(F.col("known") + F.when(n > 0, F.col("tf")).otherwise(0)).alias("n_known"),
        F.sum(F.col("logs") + F.col("tf") * F.log10(n + 1)).alias("logs"),
        F.sum("likely").alias("likely"),
    )
    end_log = math.log10(texts + 1)
    return sums.select(
        "doc_id",
        (F.col("words") + 1).alias("n_tokens"),
        (F.col("n_known") + (1 if texts else 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + end_log - (F.col("words") + 1) * math.log10(total + vocabulary + 1)).alias("base_score"),
        ((F.col("likely") + log_end) / math.log(10)).alias("score"),
    )


def likelihood_job(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Score ``documents`` with a model learned from six sevenths of them."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scores = likelihood(docs, docs.where(~held_out), model_file)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
