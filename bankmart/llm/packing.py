"""Pack tokenized documents into training sequences of equal length and similar cost.

The cost of a sequence is estimated as linear in its tokens plus quadratic in the
length of each document piece, because attention stays inside a document.  The
longest pieces are dealt out first, each to the cheapest sequence that has room.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession

from bankmart.llm.words import IdCache, span_hashes, spans, text_blocks, worker_state

CAPACITY = 2048
#: Sequences filled together. Their tokens are all that a task holds at a time.
SEQUENCES = 256
#: Cost of a token attending to another one, against the rest of the work for a token.
ATTENTION = 1 / 6144
END_ID = 1


def deal(lengths: np.ndarray, room: np.ndarray, attention: float = ATTENTION) -> list[tuple[int, int, int, int, int]]:
    """Fill sequences of the given ``room`` exactly with documents of the given ``lengths``; both have the same sum.

    Returns pieces ``(document, start, length, sequence, offset)``.  A document is
    cut only where it exceeds every sequence's free room.
    """
    free, cost = room.astype(np.int64).copy(), np.zeros(len(room))
    waiting, pieces = [], []

    def put(document: int, start: int, length: int, sequence: int) -> None:
        pieces.append((document, start, length, sequence, int(room[sequence] - free[sequence])))
        free[sequence] -= length
        cost[sequence] += length + attention * length * length

    widest = int(room.max())
    full = iter(np.flatnonzero(room == widest))
    for document, length in enumerate(lengths.tolist()):
        start = 0
        while length - start >= widest:
            put(document, start, widest, int(next(full)))
            start += widest
        if length > start:
            waiting.append((length - start, document, start))
    waiting.sort(key=lambda x: (-x[0], x[1]))
    for length, document, start in waiting:
        while length:
            fits = free >= length
            if fits.any():
                sequence, part = int(np.where(fits, cost, np.inf).argmin()), length
            else:
                sequence = int(free.argmax())
                part = int(free[sequence])
            put(document, start, part, sequence)
            start, length = start + part, length - part
    return pieces


def _tail(tokens: int, capacity: int) -> np.ndarray:
    """Sequences for the last tokens of a partition: full ones, then powers of two, which need no padding."""
    rest = tokens % capacity
    return np.array([capacity] * (tokens // capacity) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1])


def _pack(batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, run: str, capacity: int, sequences: int) -> Iterator[pa.RecordBatch]:
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    model, cache = worker_state(run, lambda: (Tokenizer.from_str(tokenizer.value), IdCache()))
    model.encode_special_tokens = True
    next_sequence = TaskContext.get().partitionId() << 33
    # documents that wait: id, token ids, and how many of those went into earlier sequences
    held: list[tuple[object, np.ndarray, int]] = []
    tokens = 0

    def encode(block, start, end, at):
        found = model.encode_batch(spans(block.data, start[at], end[at]).to_pylist(), add_special_tokens=False)
        ids = [x.ids for x in found]
        return np.array([i for x in ids for i in x], np.uint32), np.fromiter(map(len, ids), np.int64, len(ids))

    def filled(room: np.ndarray, type_: pa.DataType) -> pa.RecordBatch:
        """Fill the sequences with the first waiting tokens."""
        nonlocal held, tokens, next_sequence
        total, left = int(room.sum()), int(room.sum())
        taken, lengths = [], []
        for doc_id, ids, done in held:
            if not left:
                break
            lengths.append(min(left, len(ids) - done))
            left -= lengths[-1]
            taken.append((doc_id, ids, done))
        rows = []
        for k, start, length, sequence, offset in deal(np.array(lengths), room):
            doc_id, ids, done = taken[k]
            start += done
            rows.append((doc_id, start, length, zlib.crc32(ids[start : start + length].tobytes()), len(ids), next_sequence + sequence, offset))
        doc_id, ids, done = taken[-1]
        rest = [(doc_id, ids, done + lengths[-1])] if done + lengths[-1] < len(ids) else []
        held, tokens, next_sequence = rest + held[len(taken) :], tokens - total, next_sequence + len(room)
        columns = list(zip(*rows))
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], type_), *(pa.array(c, pa.int64()) for c in columns[1:])],
            ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
        )

    type_ = pa.int64()
    for batch in batches:
        type_ = batch.schema.types[0]
        for block in text_blocks(batch.column(1)):
            start, end, first = block.words()
            h = span_hashes(block.data, start, end, fold=False)
            ids, length = cache.ids(h, partial(encode, block, start, end))
            ends = np.concatenate(([0], np.cumsum(length)))[first]
            for doc_id, a, b in zip(batch.column(0).slice(block.first, block.rows).to_pylist(), ends, ends[1:]):
                held.append((doc_id, np.append(ids[a:b], np.uint32(END_ID)), 0))
                tokens += int(b - a) + 1
            while tokens >= sequences * capacity:
                yield filled(np.full(sequences, capacity), type_)
    if tokens:
        yield filled(_tail(tokens, capacity), type_)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, sequences: int = SEQUENCES) -> DataFrame:
    """Pieces of all documents (``doc_id, text``), each with its place in a sequence of at most ``capacity`` tokens.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.
    The tokenizer must drop white space and never look across it, so that words can
    be encoded on their own.  Every document ends with an end token; a NULL or empty
    text is only that.  Each partition is packed by itself, without a shuffle;
    its last tokens go into sequences whose lengths are powers of two.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        partial(_pack, tokenizer=tokenizer, run=uuid.uuid4().hex, capacity=capacity, sequences=sequences),
        f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
    )


def pack_documents_job(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Training sequences of 2048 tokens from ``documents``."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), tokenizer_file)
