"""Byte-level BPE encoding and decoding on padded numpy matrices.

Text pieces of similar length share a matrix, one piece a row.  In every round
each row merges its leftmost pair of the lowest rank; a hash table gives the rank
of a pair, and rows with nothing left to merge leave the matrix.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from bankmart.llm.words import HashTable, IdCache, by_width, padded, ranges, span_hashes, text_blocks, worker_state

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer pieces are merged with a queue, as a matrix row takes time in the square of its length.
LONGEST_ROW = 2048
_NONE = np.int32(2**31 - 1)


class BytePairs:
    """A vocabulary of byte strings whose ids are their merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.words = [b""] * (max(ranks.values()) + 1)
        for word, rank in ranks.items():
            self.words[rank] = word
        self.flat = np.frombuffer(b"".join(self.words), np.uint8)
        self.length = np.fromiter(map(len, self.words), np.int64, len(self.words))
        self.begin = np.cumsum(self.length) - self.length
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [(ranks[w[:k]], ranks[w[k:]], r) for w, r in ranks.items() for k in range(1, len(w)) if w[:k] in ranks and w[k:] in ranks]
        left, right, merged = np.array(pairs, np.uint64).T
        self.pairs = HashTable(self._key(left, right), merged)
        self.whole = HashTable(span_hashes(self.flat, self.begin, self.begin + self.length, fold=False), np.arange(len(self.words)))

    @staticmethod
    def load(rank_file: str) -> BytePairs:
        with open(rank_file, "rb") as f:
            return BytePairs({base64.b64decode(word): int(rank) for word, rank in map(bytes.split, f)})

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.uint64) << np.uint64(32)) + right.astype(np.uint64) + np.uint64(1)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        found = self.pairs.find(self._key(left, right))
        return np.where(found < 0, _NONE, found)

    def merge(self, text: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of every row of padded bytes (as a matrix) and how many there are."""
        tokens, out, size = self.of_byte[text], np.zeros(text.shape, np.int32), length.copy()
        rank = np.full(text.shape, _NONE)
        inside = np.arange(1, text.shape[1]) < length[:, None]
        rank[:, :-1][inside] = self._rank(tokens[:, :-1][inside], tokens[:, 1:][inside])
        row = np.arange(len(text))
        while len(row):
            at = rank.argmin(axis=1)
            every = np.arange(len(row))
            best = rank[every, at]
            done = best == _NONE
            if done.any():
                out[row[done], : tokens.shape[1]] = tokens[done]
                row, tokens, rank, at, best = row[~done], tokens[~done], rank[~done], at[~done], best[~done]
                every = np.arange(len(row))
                if not len(row):
                    break
            # close the gap behind the merged pair; the matrix loses a column
            column = np.arange(tokens.shape[1] - 1)
            source = column + (column > at[:, None])
            tokens, rank = np.take_along_axis(tokens, source, 1), np.take_along_axis(rank, source + (column == at[:, None]), 1)
            tokens[every, at] = best
            size[row] -= 1
            left, right = at > 0, at + 1 < size[row]
            rank[every[left], at[left] - 1] = self._rank(tokens[every[left], at[left] - 1], best[left])
            rank[every, at] = _NONE
            rank[every[right], at[right]] = self._rank(best[right], tokens[every[right], at[right] + 1])
        return out, size

    def merge_long(self, text: bytes) -> list[int]:
        """The same merges for one long piece, with a queue of pairs and links between neighbours."""
        token = [self.ranks[text[i : i + 1]] for i in range(len(text))]
        after, before = list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
        words, queue = self.words, []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(text) and (rank := self.ranks.get(words[token[i]] + words[token[after[i]]])) is not None:
                heapq.heappush(queue, (rank, i, token[i], token[after[i]]))

        for i in range(len(text)):
            offer(i)
        while queue:
            rank, i, left, right = heapq.heappop(queue)
            j = after[i]
            if token[i] != left or j >= len(text) or token[j] != right:
                continue
            token[i], token[j], after[i] = rank, -1, after[j]
            if after[j] < len(text):
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [t for t in token if t >= 0]

    def encode(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many pieces of ``data``, one after another, and how many each has."""
        whole = self.whole.find(hashes)
        count = np.ones(len(start), np.int64)
        rows: list[tuple[np.ndarray, np.ndarray]] = [(np.flatnonzero(whole >= 0), whole[whole >= 0][:, None])]
        cut = np.flatnonzero(whole < 0)
        length = end - start
        for width, group in by_width(length[cut]):
            group = cut[group]
            if width > LONGEST_ROW:
                for i in group:
                    ids = self.merge_long(data[start[i] : end[i]].tobytes())
                    count[i] = len(ids)
                    rows.append((np.array([i]), np.array([ids], np.int32)))
                continue
            for at in np.array_split(group, -(-len(group) * width // 100_000)):
                matrix, count[at] = self.merge(padded(data, start[at], length[at], width), length[at])
                rows.append((at, matrix))
        out = np.zeros(count.sum(), np.uint32)
        begin = np.cumsum(count) - count
        for at, matrix in rows:
            out[ranges(begin[at], count[at])] = matrix[np.arange(matrix.shape[1]) < count[at][:, None]]
        return out, count

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the ids stand for."""
        return self.flat[ranges(self.begin[ids], self.length[ids])]


def encode_batches(batches: Iterator[pa.RecordBatch], pairs: Broadcast, run: str, pattern: str) -> Iterator[tuple[pa.Array, BytePairs, np.ndarray, np.ndarray]]:
    """For each block of texts: their document ids, the vocabulary, all token ids, and where each text's ids end."""
    import regex

    split, cache, model = regex.compile(pattern), worker_state(run, IdCache), pairs.value
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            texts = [bytes(block.data[a:b]).decode() for a, b in zip(block.offsets, block.offsets[1:])]
            pieces = [split.findall(t) for t in texts]
            characters = np.fromiter((len(p) for ps in pieces for p in ps), np.int64)
            first_bytes = np.append(np.flatnonzero((block.data & 0xC0) != 0x80), len(block.data))
            edges = first_bytes[np.concatenate(([0], np.cumsum(characters)))]
            start, end = edges[:-1], edges[1:]
            h = span_hashes(block.data, start, end, fold=False)
            ids, count = cache.ids(h, lambda at: model.encode(block.data, start[at], end[at], h[at]))
            last = np.concatenate(([0], np.cumsum(count)))[np.cumsum([0, *map(len, pieces)])]
            yield batch.column(0).slice(block.first, block.rows), model, ids, last


def _encode(batches: Iterator[pa.RecordBatch], pairs: Broadcast, run: str, pattern: str) -> Iterator[pa.RecordBatch]:
    for doc_ids, _, ids, last in encode_batches(batches, pairs, run, pattern):
        yield pa.RecordBatch.from_arrays([doc_ids, pa.ListArray.from_arrays(last.astype(np.int32), ids.astype(np.int32))], ["doc_id", "ids"])


def _digests(batches: Iterator[pa.RecordBatch], pairs: Broadcast, run: str, pattern: str) -> Iterator[pa.RecordBatch]:
    sha = lambda x: hashlib.sha256(x.tobytes()).hexdigest()
    for doc_ids, model, ids, last in encode_batches(batches, pairs, run, pattern):
        rows = [ids[a:b] for a, b in zip(last, last[1:])]
        yield pa.RecordBatch.from_arrays(
            [doc_ids, pa.array(np.diff(last)), pa.array(map(sha, rows), pa.string()), pa.array([sha(model.decode(r)) for r in rows], pa.string())],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )


def encode(docs: DataFrame, rank_file: str, pattern: str = PATTERN) -> DataFrame:
    """``doc_id, ids``: token ids of every text of ``docs`` (``doc_id, text``); none for a NULL or empty text."""
    pairs = docs.sparkSession.sparkContext.broadcast(BytePairs.load(rank_file))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(partial(_encode, pairs=pairs, run=uuid.uuid4().hex, pattern=pattern), f"doc_id {id_type}, ids array<int>")


def _decode(batches: Iterator[pa.RecordBatch], pairs: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [None if ids is None else pairs.value.decode(np.array(ids, np.int64)).tobytes() for ids in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], ["doc_id", "bytes"])


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, bytes`` from ``doc_id, ids``; NULL ids stay NULL."""
    pairs = encoded.sparkSession.sparkContext.broadcast(BytePairs.load(rank_file))
    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(partial(_decode, pairs=pairs), f"doc_id {id_type}, bytes binary")


def encode_digests(docs: DataFrame, rank_file: str, pattern: str = PATTERN) -> DataFrame:
    """Number of tokens and digests of the ids and of the bytes they decode to, for comparing corpora without moving the ids."""
    pairs = docs.sparkSession.sparkContext.broadcast(BytePairs.load(rank_file))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(partial(_digests, pairs=pairs, run=uuid.uuid4().hex, pattern=pattern), schema)


def encode_digests_job(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of all ``documents``."""
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_digests(spark.read.parquet(f"{source_dir}/documents.parquet"), rank_file)
