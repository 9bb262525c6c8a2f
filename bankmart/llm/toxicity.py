"""Toxic documents by a subsequence string kernel and a support vector machine.

Two strings are alike if they share letters in the same order, even with other
letters between them, so an insult is recognised with characters inserted or left
out.  The kernel counts common subsequences of three characters; each gap lowers
their weight.  Nystroem landmarks turn the kernel into a linear machine whose
weights fold back onto the subsequences, so that a text is scored by looking up
the subsequences of its words.  A document is as toxic as its most toxic string.

Some insults are made of ordinary words.  A second machine of the same kind reads
every two neighbouring words as one string.  It learns from the toxic documents
in which the first one finds nothing.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.llm.words import Block, WordCache, by_width, padded, span_hashes, text_blocks, worker_state
from bankmart.sources.store import checkpointed

#: Labelled documents that the machine is trained on.
SAMPLE_DOCUMENTS = 20_000
#: Strings of each kind, toxic and clean, that the driver sees.
SAMPLE_STRINGS = 60_000
LANDMARKS = 400
#: Weight of a subsequence for each character it spans, and the widest span.
DECAY, SPAN = 0.7, 6
#: A longer word is read in overlapping windows of this many bytes.
WINDOW = 24
#: Expected number of strings that would mark toxic documents by chance alone.
CHANCE = 0.1

_PICKS = [(0, j, k) for j in range(1, SPAN - 1) for k in range(j + 1, SPAN)]
#: Characters that stand in for a letter.
_STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}


def _classes() -> np.ndarray:
    """64 classes of bytes: letters without case, and the others spread over the rest.

    0 takes part in no subsequence: it fills up rows, and stands for the white space in a spelled-out word.
    """
    out = 27 + np.arange(256) % 37
    out[97:123] = out[65:91] = np.arange(1, 27)
    for sign, letter in _STAND_INS.items():
        out[ord(sign)] = ord(letter) - 96
    out[[0, 32, *range(9, 14)]] = 0
    return out


_CLASS = _classes()


def subsequences(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of every padded row: the codes of its subsequences and their weights, scaled so that the squares add up to 1."""
    symbols = _CLASS[text]
    wide = np.concatenate((symbols, np.zeros((len(text), SPAN), symbols.dtype)), axis=1)
    n = text.shape[1]
    codes = np.stack([(wide[:, :n] * 64 + wide[:, j : j + n]) * 64 + wide[:, k : k + n] for _, j, k in _PICKS], axis=2)
    there = np.stack([(wide[:, :n] > 0) & (wide[:, j : j + n] > 0) & (wide[:, k : k + n] > 0) for _, j, k in _PICKS], axis=2)
    weights = there * np.array([DECAY ** (k - 2) for _, _, k in _PICKS])
    norm = np.sqrt((weights**2).sum(axis=(1, 2), keepdims=True))
    return codes.reshape(len(text), -1), (weights / np.maximum(norm, 1e-9)).reshape(len(text), -1).astype(np.float32)


def _matrix(strings: list[bytes]) -> np.ndarray:
    length = np.fromiter(map(len, strings), np.int64, len(strings))
    data = np.frombuffer(b"".join(strings) + b"\0", np.uint8)
    return padded(data, np.cumsum(length) - length, np.minimum(length, WINDOW), WINDOW)


@dataclass
class Machine:
    """Weights of all subsequences, in words and in pairs of words, and the line from a document's highest values to its probability.

    There are no weights for what the labelled documents say nothing about.
    """

    words: np.ndarray | None = None
    pairs: np.ndarray | None = None
    line: tuple[float, float, float] = (0.0, 0.0, -4.0)

    def probability(self, word: np.ndarray, pair: np.ndarray) -> np.ndarray:
        a, b, c = self.line
        return 1 / (1 + np.exp(-np.clip(a * word + b * pair + c, -50, 50)))


def _values(weights: np.ndarray, text: np.ndarray) -> np.ndarray:
    codes, by_code = subsequences(text)
    return (weights[codes] * by_code).sum(axis=1)


def _separate(x: np.ndarray, y: np.ndarray, importance: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """A linear machine with squared hinge loss, by Newton steps on the rows inside the margin."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        active = y * (x @ w) < 1
        a, c = x[active], importance[active][:, None]
        new = np.linalg.solve((a * c).T @ a + penalty * np.eye(len(w)), (a * c).T @ y[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def fit_strings(toxic: list[bytes], clean: list[bytes], landmarks: int = LANDMARKS) -> np.ndarray:
    """Weights over the subsequences that tell toxic strings from clean ones.

    After each fit the clean strings with the highest values join the landmarks and the training rows.
    """
    rng = np.random.default_rng(0)
    bad, good = _matrix(toxic), _matrix(clean)
    chosen = rng.permutation(len(good))[: min(len(good), 5000)]
    hard = chosen[: landmarks // 2]
    weights = np.zeros(64**3, np.float32)
    for _ in range(5):
        marks = np.concatenate((bad[rng.permutation(len(bad))[: landmarks // 2]], good[hard]))
        codes, values = subsequences(marks)
        # columns only for the subsequences that a landmark has; column 0 stands for all others
        own = np.unique(codes[values > 0])
        column = np.zeros(64**3, np.int64)
        column[own] = np.arange(1, len(own) + 1)
        by_column = np.zeros((len(own) + 1, len(marks)), np.float32)
        np.add.at(by_column, (column[codes], np.arange(len(marks))[:, None]), values)
        by_column[0] = 0

        def kernel(rows: np.ndarray) -> np.ndarray:
            out = np.zeros((len(rows), len(marks)), np.float32)
            for at in np.array_split(np.arange(len(rows)), -(-len(rows) // 256)):
                c, v = subsequences(rows[at])
                c = column[c]
                for k in np.flatnonzero(((v > 0) & (c > 0)).any(axis=0)):
                    out[at] += by_column[c[:, k]] * v[:, k, None]
            return out

        values, vectors = np.linalg.eigh(kernel(marks) + 1e-3 * np.eye(len(marks)))
        root = vectors / np.sqrt(np.maximum(values, 1e-4))
        rows = np.concatenate((bad, good[chosen]))
        label = np.concatenate((np.ones(len(bad)), -np.ones(len(chosen))))
        x = np.append(kernel(rows) @ root, np.ones((len(rows), 1)), axis=1)
        importance = np.where(label > 0, max(1.0, len(chosen) / len(bad) / 10), 1.0)
        w = _separate(x, label, importance)
        weights = np.zeros(64**3, np.float32)
        weights[own] = by_column[1:] @ (root @ w[:-1])
        scores = np.concatenate([_values(weights, part) for part in np.array_split(good, -(-len(good) // 4096))])
        worst = np.argsort(-scores)[:1000]
        hard = worst[: landmarks // 2]
        chosen = np.union1d(chosen, worst)
    return weights


def strings_of(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of the strings to judge, and the hash of the word before each.

    They are the words; a run of single characters, as in a spelled-out word, counts as one.
    Long ones are cut into overlapping windows.
    """
    start, end, first = block.words()
    doc = np.repeat(np.arange(block.rows), np.diff(first))
    h = span_hashes(block.data, start, end, fold=True)
    single = end - start == 1
    joins = np.zeros(len(start), bool)
    joins[1:] = single[1:] & single[:-1] & (doc[1:] == doc[:-1])
    head = np.flatnonzero(~joins)
    last = np.append(head[1:], len(start))[: len(head)] - 1
    before = np.where((head > 0) & (doc[head] == doc[head - 1]), h[head - 1], 0) if len(head) else np.zeros(0, np.uint64)
    start, end, doc = start[head], end[last] if len(head) else end, doc[head]
    windows = np.maximum(1, -(-(end - start - WINDOW // 2) // (WINDOW // 2)))
    source = np.repeat(np.arange(len(start)), windows)
    begin = start[source] + WINDOW // 2 * (np.arange(len(source)) - (np.cumsum(windows) - windows)[source])
    return begin, np.minimum(end[source], begin + WINDOW), doc[source], before[source].astype(np.uint64)


@dataclass
class Pairs:
    """All neighbouring words of a block: the document and the hash of each pair, and the hash of the word before it."""

    block: Block

    def __post_init__(self) -> None:
        self.start, self.end, first = self.block.words()
        doc = np.repeat(np.arange(self.block.rows), np.diff(first))
        h = span_hashes(self.block.data, self.start, self.end, fold=True)
        self.left = np.flatnonzero(doc[1:] == doc[:-1])
        self.doc = doc[self.left]
        self.hashes = h[self.left] * np.uint64(31) + h[self.left + 1]
        inside = (self.left > 0) & (doc[self.left - 1] == self.doc)
        self.before = np.where(inside, h[self.left - 1], np.uint64(0))

    def text(self, at: np.ndarray) -> np.ndarray:
        """A row for each of the pairs ``at``: the end of the first word and the beginning of the second, in lower case and without a gap."""
        left, half = self.left[at], WINDOW // 2
        place = self.end[left][:, None] + np.arange(-half, 0)
        tail = np.where(place >= self.start[left][:, None], self.block.data[np.maximum(place, 0)], 0)
        length = self.end[left + 1] - self.start[left + 1]
        head = padded(self.block.data, self.start[left + 1], np.minimum(length, half), half)
        out = np.concatenate((tail, head), axis=1).astype(np.uint8)
        return np.where((out >= 65) & (out <= 90), out + 32, out).astype(np.uint8)


def _pair_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct pairs of neighbouring words with the word before them."""
    for batch in batches:
        for block in text_blocks(batch.column(0)):
            pairs = Pairs(block)
            _, at = np.unique(pairs.hashes * np.uint64(31) + pairs.before, return_index=True)
            rows = pa.Array.from_buffers(pa.binary(WINDOW), len(at), [None, pa.py_buffer(pairs.text(at).tobytes())])
            yield pa.RecordBatch.from_arrays([rows.cast(pa.binary()), pa.array(pairs.before[at].view(np.int64))], ["string", "before"])


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct strings with the word before them, of labelled texts."""
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        for block in text_blocks(batch.column(0)):
            start, end, doc, before = strings_of(block)
            h = span_hashes(block.data, start, end, fold=True)
            label = toxic[block.first + doc]
            _, at = np.unique((h * np.uint64(31) + before) * np.uint64(2) + label, return_index=True)
            words = pa.array([bytes(block.data[a:b]).lower() for a, b in zip(start[at], end[at])], pa.binary())
            yield pa.RecordBatch.from_arrays([words, pa.array(before[at].view(np.int64)), pa.array(label[at])], ["string", "before", "toxic"])


def _highest(batches: Iterator[pa.RecordBatch], machine: Broadcast, run: str) -> Iterator[pa.RecordBatch]:
    """Each text's highest values over its words and over its pairs of words, and the probability that they give."""
    model = machine.value
    cached_words, cached_pairs = worker_state(run, lambda: (WordCache(1, 1 << 21), WordCache(1, 1 << 21 if model.pairs is not None else 1)))

    def word_values(block: Block, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        out = np.zeros((len(start), 1), np.float32)
        for width, group in by_width(end - start, (4, 6, 8, 10, 12, 16, WINDOW)):
            for at in np.array_split(group, -(-len(group) * width // 50_000)):
                out[at, 0] = _values(model.words, padded(block.data, start[at], end[at] - start[at], width))
        return out

    def pair_values(pairs: Pairs, wanted: np.ndarray) -> np.ndarray:
        parts = np.array_split(wanted, -(-len(wanted) // 2000))
        return np.concatenate([_values(model.pairs, pairs.text(at)) for at in parts])[:, None]

    for batch in batches:
        for block in text_blocks(batch.column(1)):
            word, pair = np.full(block.rows, -2.0), np.full(block.rows, -2.0)
            if model.words is not None:
                start, end, doc, _ = strings_of(block)
                h = span_hashes(block.data, start, end, fold=True)
                np.maximum.at(word, doc, cached_words.rows(h, lambda at: word_values(block, start[at], end[at]))[:, 0])
            if model.pairs is not None:
                pairs = Pairs(block)
                np.maximum.at(pair, pairs.doc, cached_pairs.rows(pairs.hashes, lambda at: pair_values(pairs, at))[:, 0])
            ids = batch.column(0).slice(block.first, block.rows)
            columns = [ids, pa.array(word), pa.array(pair), pa.array(model.probability(word, pair))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "word", "pair", "score"])


def score_texts(docs: DataFrame, machine: Machine) -> DataFrame:
    """``doc_id, word, pair, score``: the highest values of each text and its probability."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sent = docs.sparkSession.sparkContext.broadcast(machine)
    return docs.select("doc_id", "text").mapInArrow(
        partial(_highest, machine=sent, run=uuid.uuid4().hex), f"doc_id {id_type}, word double, pair double, score double"
    )


def _fit_line(word: np.ndarray, pair: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression of the labels on the highest values."""
    line = np.zeros(3)
    x = np.stack((word, pair, np.ones(len(word))), axis=1)
    x[:, :2] *= x[:, :2].std(axis=0) > 0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -50, 50)))
        line += np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-2 * np.eye(3), x.T @ (toxic - p) - 1e-2 * line)
    return tuple(map(float, line))


def _least_contexts(types: int, share: float) -> float:
    """So many contexts in a row, all toxic, are no accident in any of ``types`` strings if ``share`` of all contexts is toxic."""
    return max(3.0, math.log(types / CHANCE) / -math.log(share))


def _toxic_pairs(missed: DataFrame, clean: DataFrame, share: float) -> tuple[list[bytes], list[bytes]]:
    """Pairs of words that mark the texts ``missed``, and pairs from the texts ``clean``, half of them with a word of the former.

    A pair marks a text under the same conditions as a word.
    """
    contexts = "string binary, before long"
    toxic = checkpointed(missed.select("text").mapInArrow(_pair_contexts, contexts).distinct().groupBy("string").agg(F.count(F.lit(1)).alias("toxic")))
    types = toxic.count()
    if not types:
        return [], []
    often = toxic.where(F.col("toxic") >= _least_contexts(types, share))
    ordinary = clean.select("text").mapInArrow(_pair_contexts, contexts)
    seen = ordinary.join(often.select("string"), "string").distinct().groupBy("string").agg(F.count(F.lit(1)).alias("clean"))
    marks = often.join(seen, "string", "left").where("toxic >= 50 * coalesce(clean, 0)")
    bad = [bytes(r.string) for r in marks.orderBy(F.desc("toxic"), "string").limit(SAMPLE_STRINGS // 20).collect()]
    if not bad:
        return [], []
    half = WINDOW // 2
    near = F.substring("string", 1, half).isin([b[:half] for b in bad]) | F.substring("string", half + 1, half).isin([b[half:] for b in bad])
    strings = ordinary.select("string").distinct()
    drawn = [strings.where(kind).orderBy(F.xxhash64("string")).limit(SAMPLE_STRINGS // 2) for kind in (near, ~near)]
    return bad, [bytes(r.string) for part in drawn for r in part.collect() if bytes(r.string) not in set(bad)]


def train(docs: DataFrame, labels: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> Machine:
    """Fit the machine on at most ``documents`` labelled rows, drawn by a hash of their id.

    Labels mark whole documents, so the toxic strings are found first: those that
    follow many different words in toxic documents and almost none in clean ones.
    Copies of a document repeat its contexts and therefore count once.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    chosen = known.select("doc_id", (F.col("toxic") == 1).alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    sample = checkpointed(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    seen = sample.select("text", "toxic").mapInArrow(_contexts, "string binary, before long, toxic boolean").distinct()
    strings = checkpointed(seen.groupBy("string").agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean")))
    types, toxic, clean = strings.agg(F.count(F.lit(1)), F.sum("toxic"), F.sum("clean")).first()
    if not toxic or not clean:
        return Machine()
    share = toxic / (toxic + clean)
    marking = (F.col("toxic") >= _least_contexts(types, share)) & (F.col("toxic") >= 50 * F.col("clean")) & (F.length("string") >= 3)
    drawn = strings.withColumn("marks", marking).where("marks or clean > 0").where("length(string) >= 2")
    bad = [bytes(r.string) for r in drawn.where("marks").orderBy(F.desc("toxic"), "string").limit(SAMPLE_STRINGS // 20).collect()]
    good = [bytes(r.string) for r in drawn.where("not marks").orderBy(F.xxhash64("string")).limit(SAMPLE_STRINGS).collect()]
    machine, missed = Machine(), sample.where("toxic")
    if bad and good:
        machine, scored = _calibrated(sample, Machine(fit_strings(bad, good)))
        a, _, c = machine.line
        missed = sample.join(F.broadcast(scored.where(F.col("toxic") & (a * F.col("word") + c < 0)).select("doc_id").distinct()), "doc_id")
    bad, good = _toxic_pairs(missed, sample.where("not toxic"), share)
    if bad and good:
        machine, _ = _calibrated(sample, Machine(machine.words, fit_strings(bad, good)))
    return machine


def _calibrated(sample: DataFrame, machine: Machine) -> tuple[Machine, DataFrame]:
    """The machine with its line fitted to ``sample``, and the values of ``sample``."""
    labels = sample.select("doc_id", "toxic").distinct()
    scored = checkpointed(score_texts(sample, machine).join(F.broadcast(labels), "doc_id"))
    rows = scored.select("word", "pair", "toxic").toPandas()
    line = _fit_line(rows["word"].to_numpy(), rows["pair"].to_numpy(), rows["toxic"].to_numpy().astype(float))
    return Machine(machine.words, machine.pairs, line), scored


def detect_toxicity(docs: DataFrame, training: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs`` (``doc_id, text``).

    Learned from the texts of ``training`` and ``labels`` (``doc_id, toxic``).  A NULL
    or empty text has no strings and gets the lowest score.
    """
    scores = score_texts(docs, train(training, labels))
    return scores.select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def detect_toxicity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of ``documents``, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out)
    return detect_toxicity(docs, docs, labels).select("doc_id", held_out.alias("held_out"), "score", "predicted")
