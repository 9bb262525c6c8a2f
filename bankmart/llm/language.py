"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads the bytes of a word, forwards and backwards, and gives
language probabilities at every byte.  A document's probabilities are the mean
over all bytes of its words.  Training is backpropagation through time in numpy
on a bounded sample of labelled documents.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.llm.words import WordCache, by_width, padded, span_hashes, text_blocks, worker_state

#: Labelled documents of each language that the network is trained on, and words taken from all of them.
SAMPLE_DOCUMENTS = 400
SAMPLE_WORDS = 24_000
HIDDEN = 16
#: A longer word is read in pieces of this many bytes.
LONGEST = 48
UNKNOWN = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ByteNetwork:
    """Two gated recurrent layers side by side; every byte has its own input weights."""

    def __init__(self, classes: int, hidden: int = HIDDEN, seed: int = 0):
        rng = np.random.default_rng(seed)
        weights = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        self.hidden = hidden
        # for each direction: input (update, reset, candidate), recurrent gates, recurrent candidate
        self.p = {f"{d}{k}": w for d in "fb" for k, w in (("x", weights(256, 3 * hidden)), ("g", weights(hidden, 2 * hidden)), ("c", weights(hidden, hidden)))}
        self.p |= {"o": weights(2 * hidden, classes), "ob": np.zeros(classes, np.float32)}

    def _run(self, side: str, text: np.ndarray, length: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
        h, H = np.zeros((len(text), self.hidden), np.float32), self.hidden
        states, steps = np.zeros((text.shape[1], len(text), H), np.float32), []
        x, g, c = (self.p[side + k] for k in "xgc")
        order = range(text.shape[1]) if side == "f" else range(text.shape[1] - 1, -1, -1)
        for t in order:
            on = (t < length)[:, None]
            into = x[text[:, t]]
            gates = _sigmoid(into[:, : 2 * H] + h @ g)
            z, r = gates[:, :H], gates[:, H:]
            new = np.tanh(into[:, 2 * H :] + (r * h) @ c)
            if keep:
                steps.append((t, on, h, z, r, new))
            h = np.where(on, h + z * (new - h), h)
            states[t] = h
        return states, steps

    def positions(self, text: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Class probabilities at every byte: (position, word, class)."""
        states = np.concatenate([self._run(side, text, length, False)[0] for side in "fb"], axis=2)
        return self._softmax(states)

    def _softmax(self, states: np.ndarray) -> np.ndarray:
        out = states @ self.p["o"] + self.p["ob"]
        out = np.exp(out - out.max(axis=2, keepdims=True))
        return out / out.sum(axis=2, keepdims=True)

    def gradients(self, text: np.ndarray, length: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross entropy over all positions."""
        runs = {side: self._run(side, text, length, True) for side in "fb"}
        states = np.concatenate([runs[side][0] for side in "fb"], axis=2)
        error = self._softmax(states)
        error[:, np.arange(len(text)), label] -= 1
        error *= (np.arange(text.shape[1])[:, None] < length)[:, :, None] / length.sum()
        H = self.hidden
        out = {"o": np.einsum("tnh,tnk->hk", states, error, optimize=True), "ob": error.sum(axis=(0, 1))}
        into_states = error @ self.p["o"].T
        for side, part in (("f", slice(0, H)), ("b", slice(H, 2 * H))):
            g, c = self.p[side + "g"], self.p[side + "c"]
            dx, dg, dc = (np.zeros_like(self.p[side + k]) for k in "xgc")
            back = np.zeros((len(text), H), np.float32)
            for t, on, h, z, r, new in reversed(runs[side][1]):
                total = back + into_states[t][:, part]
                step = total * on
                d_new = step * z * (1 - new * new)
                d_reset = (d_new @ c.T) * h * r * (1 - r)
                d_gates = np.concatenate((step * (new - h) * z * (1 - z), d_reset), axis=1)
                dc += (r * h).T @ d_new
                dg += h.T @ d_gates
                np.add.at(dx, text[:, t], np.concatenate((d_gates, d_new), axis=1))
                back = total * ~on + step * (1 - z) + (d_new @ c.T) * r + d_gates @ g.T
            out |= {side + "x": dx, side + "g": dg, side + "c": dc}
        return out

    def fit(self, text: np.ndarray, length: np.ndarray, label: np.ndarray, epochs: int = 4, batch: int = 512, rate: float = 0.01, seed: int = 0) -> None:
        """Adam over shuffled batches of words."""
        rng, step = np.random.default_rng(seed), 0
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for epoch in range(epochs):
            for at in np.array_split(rng.permutation(len(text)), -(-len(text) // batch)):
                step += 1
                width = int(length[at].max())
                for k, gradient in self.gradients(text[at, :width], length[at], label[at]).items():
                    first[k] += 0.1 * (gradient - first[k])
                    second[k] += 0.01 * (gradient**2 - second[k])
                    change = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
                    self.p[k] -= (rate * 0.5**epoch * change).astype(np.float32)


def _lower(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def _cut(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut long words: start, length and word of every piece."""
    pieces = -(-(end - start) // LONGEST)
    word = np.repeat(np.arange(len(start)), pieces)
    begin = start[word] + LONGEST * (np.arange(len(word)) - (np.cumsum(pieces) - pieces)[word])
    return begin, np.minimum(end[word] - begin, LONGEST), word


def _sums(network: ByteNetwork, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """For each word the sum of its bytes' class probabilities, and how many bytes it has."""
    begin, length, word = _cut(start, end)
    per_piece = np.zeros((len(begin), len(network.p["ob"]) + 1), np.float32)
    per_piece[:, -1] = length
    for width, group in by_width(length, (4, 6, 8, 10, 12, 14, 16, 20, 24, 32, LONGEST)):
        for at in np.array_split(group, -(-len(group) // 2048)):
            text = _lower(padded(data, begin[at], length[at], width))
            inside = np.arange(width)[:, None] < length[at]
            per_piece[at, :-1] = np.einsum("tnk,tn->nk", network.positions(text, length[at]), inside.astype(np.float32))
    return np.add.reduceat(per_piece, np.searchsorted(word, np.arange(len(start))), axis=0)


def _letters(data: np.ndarray) -> np.ndarray:
    """Bytes that may belong to a letter: A-Z, a-z and everything beyond ASCII."""
    return ((data | 32) >= 97) & ((data | 32) <= 122) | (data >= 128)


def _identify(batches: Iterator[pa.RecordBatch], model: Broadcast, run: str) -> Iterator[pa.RecordBatch]:
    network, languages = model.value
    cache = worker_state(run, lambda: WordCache(len(languages) + 1, 1 << 20))
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            start, end, first = block.words()
            lettered = np.concatenate(([0], np.cumsum(_letters(block.data))))
            of_word = np.repeat(np.arange(block.rows), np.diff(first))
            use = np.flatnonzero(lettered[end] > lettered[start])
            start, end, of_word = start[use], end[use], of_word[use]
            h = span_hashes(block.data, start, end, fold=True)
            sums = cache.rows(h, lambda at: _sums(network, block.data, start[at], end[at])) if len(h) else np.zeros((0, len(languages) + 1))
            pooled = np.stack([np.bincount(of_word, column, block.rows) for column in sums.T], axis=1)
            share = pooled[:, :-1] / np.maximum(pooled[:, -1:], 1)
            best = share.argmax(axis=1)
            known = pooled[:, -1] > 0
            ascii_letters = np.concatenate(([0], np.cumsum(_letters(block.data) & (block.data < 128))))[block.offsets]
            for i in np.flatnonzero(known & (np.diff(ascii_letters) == 0)):
                known[i] = any(map(str.isalpha, bytes(block.data[block.offsets[i] : block.offsets[i + 1]]).decode("utf-8", "replace")))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(block.first, block.rows),
                    pa.array([languages[k] if ok else UNKNOWN for k, ok in zip(best, known)], pa.string()),
                    pa.array(np.where(known, np.clip(share.max(axis=1), 0, 1), 0.0)),
                ],
                ["doc_id", "lang_pred", "score"],
            )


def train(labelled: DataFrame, per_language: int = SAMPLE_DOCUMENTS, words: int = SAMPLE_WORDS) -> tuple[ByteNetwork, list[str]]:
    """Fit the network on ``labelled`` (``doc_id, text, lang``).

    Of each language ``per_language`` documents are drawn by a hash of their id, and
    of all their words ``words`` at random.
    """
    rank = F.row_number().over(_by_language())
    chosen = labelled.where(F.col("lang").isNotNull()).select("doc_id", "lang").withColumn("_rank", rank).where(F.col("_rank") <= per_language)
    texts = labelled.select("doc_id", "text").join(F.broadcast(chosen.drop("_rank")), "doc_id")
    # a document gives its words from a random place on, so that the driver gets a bounded sample
    parts = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: F.length(w) > 0)
    most = max(8, 4 * words // per_language)
    sample = texts.select("lang", F.slice(F.shuffle(parts, F.lit(1)), 1, most).alias("words")).toPandas()
    languages = sorted(sample["lang"].unique())
    rng = np.random.default_rng(0)
    text, length, label = [], [], []
    for k, language in enumerate(languages):
        own = [w for ws in sample.loc[sample["lang"] == language, "words"] if ws is not None for w in ws if any(map(str.isalpha, w))]
        for w in rng.choice(np.array(own, object), min(len(own), max(1, words // len(languages))), replace=False) if own else []:
            data = np.frombuffer(w.encode()[:LONGEST], np.uint8)
            text.append(np.pad(_lower(data), (0, LONGEST - len(data))))
            length.append(len(data))
            label.append(k)
    network = ByteNetwork(max(1, len(languages)))
    if text:
        network.fit(np.stack(text), np.array(length), np.array(label))
    return network, languages or [UNKNOWN]


def _by_language():
    from pyspark.sql import Window

    return Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs`` (``doc_id, text``), learned from ``labelled``.

    ``score`` is the mean probability of the language over all bytes.  A text that is
    NULL or has no letter is ``und`` with a score of 0.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(labelled))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(partial(_identify, model=model, run=uuid.uuid4().hex), f"doc_id {id_type}, lang_pred string, score double")


def identify_languages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Languages of ``documents``, learned from the labels of two thirds of them."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
