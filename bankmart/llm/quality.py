"""Quality rules: fixed limits, and robust outliers among documents of one language and source.

Every document becomes a vector of text statistics.  For each language and
source the minimum-covariance-determinant estimate describes the bulk of the
documents: starting from medians, concentration steps keep the documents nearest
to the current center and estimate center and scatter anew from them.  Documents
beyond a Mahalanobis distance limit are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.llm.words import Block, mix, span_hashes, text_blocks
from bankmart.sources.store import checkpointed

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_digits", "n_lines", "n_stutters")
#: Statistic: numerator, denominator, expected share, weight of that expectation, smallest standard deviation.
STATISTICS = {
    "word_length": ("word_chars", "n_words", 5.0, 20.0, 0.5),
    "symbols": ("n_symbols", "word_chars", 0.0, 100.0, 0.01),
    "upper": ("n_upper", "word_chars", 0.03, 100.0, 0.02),
    "digits": ("n_digits", "word_chars", 0.0, 100.0, 0.05),
    "dup_lines": ("n_dup_lines", "n_lines", 0.0, 5.0, 0.05),
    "repeats": ("n_repeat_words", "n_words", 0.0, 50.0, 0.03),
    "stutters": ("n_stutters", "n_words", 0.0, 50.0, 0.03),
}
#: Squared distance beyond which a document is an outlier: 1 in 100,000 of a normal bulk.
LIMIT = 36.0
STEPS = 4
WINDOW = 5

_FLAGS = {name: np.zeros(256, bool) for name in ("chars", "symbols", "upper", "digits")}
_FLAGS["chars"][[b for b in range(256) if b & 0xC0 != 0x80 and b != 0x20 and not 0x09 <= b <= 0x0D]] = True
_FLAGS["symbols"][list(b"#*$%&|<>")] = True
_FLAGS["upper"][65:91] = True
_FLAGS["digits"][48:58] = True


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    _, inverse, count = np.unique(keys, return_inverse=True, return_counts=True)
    return count[inverse] > 1


def count_block(block: Block) -> np.ndarray:
    """One row for each text, one column for each of ``COUNTS``."""
    data, offsets = block.data, block.offsets
    start, end, first = block.words()
    words = np.diff(first)

    def per_row(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])

    of_word = np.repeat(np.arange(block.rows), words)
    h = span_hashes(data, start, end, fold=False)
    window = h.copy()
    for k in range(1, WINDOW):
        window = mix(window * np.uint64(2 * k + 1) + np.roll(h, -k))
    whole = first[1:][of_word] - np.arange(len(h)) >= WINDOW
    twice = np.zeros(len(h), bool)
    twice[whole] = _repeats(mix(window[whole]) ^ mix(of_word[whole].astype(np.uint64)))
    cover = np.concatenate((twice, np.zeros(WINDOW, bool))).astype(np.int64)
    cover[WINDOW:] -= twice
    repeated = np.cumsum(cover)[: len(h)] > 0

    stutter = np.zeros(len(h), bool)
    stutter[1:] = (h[1:] == h[:-1]) & (of_word[1:] == of_word[:-1])

    line_start, line_end = block.runs(data != 10)
    has_word = np.searchsorted(start, line_end) > np.searchsorted(start, line_start)
    line_start, line_end = line_start[has_word], line_end[has_word]
    of_line = np.searchsorted(offsets, line_start, "right") - 1
    lines = np.bincount(of_line, minlength=block.rows)
    _, kept = np.unique(span_hashes(data, line_start, line_end, fold=False) ^ mix(of_line.astype(np.uint64)), return_index=True)
    distinct = np.bincount(of_line[kept], minlength=block.rows)
    return np.stack(
        [
            words,
            per_row(_FLAGS["chars"][data]),
            per_row(_FLAGS["symbols"][data]),
            lines - distinct,
            np.bincount(of_word[repeated], minlength=block.rows),
            per_row(_FLAGS["upper"][data]),
            per_row(_FLAGS["digits"][data]),
            lines,
            np.bincount(of_word[stutter], minlength=block.rows),
        ],
        axis=1,
    )


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column(3)):
            part, counts = batch.slice(block.first, block.rows), count_block(block)
            yield pa.RecordBatch.from_arrays([*part.columns[:3], *map(pa.array, counts.T.astype(np.int64))], ["doc_id", "lang", "source", *COUNTS])


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance from the group's ``center`` with its ``precision`` matrix (row by row)."""
    gap = [F.col(n) - F.col("center")[i] for i, n in enumerate(names)]
    total = F.lit(0.0)
    for i in range(len(names)):
        row = F.col("precision")[i * len(names) + i] * gap[i]
        for j in range(i + 1, len(names)):
            row = row + 2 * F.col("precision")[i * len(names) + j] * gap[j]
        total = total + gap[i] * row
    return total


def _estimates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turn each group's moments into its center and precision matrix.

    The smallest standard deviations count like 20 further documents, so a small
    or uniform group has a regular scatter too.
    """
    least = np.diag([x[-1] ** 2 for x in STATISTICS.values()])
    d = len(least)
    upper = np.triu_indices(d)
    for batch in batches:
        center, precision = [], []
        for n, mean, square in zip(batch.n, batch["mean"], batch.square):
            mean = np.asarray(mean, float)
            scatter = np.zeros((d, d))
            scatter[upper] = square
            scatter = scatter + np.triu(scatter, 1).T - np.outer(mean, mean)
            # half of a normal bulk has a smaller variance than the whole; 1.7 makes up for it
            scatter = (1.7 * n * scatter + 20 * least) / (n + 20) + least
            center.append(mean)
            precision.append(np.linalg.inv(scatter).ravel())
        yield pd.DataFrame({"lang": batch.lang, "source": batch.source, "center": center, "precision": precision})


def robust_estimates(vectors: DataFrame, steps: int = STEPS) -> DataFrame:
    """``lang, source, center, precision`` of the half of each group that lies closest together.

    ``vectors`` has ``lang, source`` and the columns of ``STATISTICS``; NULL is a
    group of its own.  All rows take part, and a group is only ever aggregated.
    """
    names = list(STATISTICS)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    schema = "lang string, source string, center array<double>, precision array<double>"
    medians = [F.percentile_approx(n, 0.5, 1000).alias(n) for n in names]
    start = np.diag([1 / x[-1] ** 2 for x in STATISTICS.values()]).ravel().tolist()
    groups = vectors.groupBy("lang", "source").agg(*medians)
    groups = groups.select("lang", "source", F.array(*names).alias("center"), F.array(*map(F.lit, start)).alias("precision"))
    for _ in range(steps):
        near = with_distance(vectors, checkpointed(groups))
        half = near.groupBy("lang", "source").agg(F.percentile_approx("distance", 0.5, 1000).alias("half"))
        inner = same_group(near, half).where("distance <= half")
        moments = inner.groupBy("lang", "source").agg(
            F.count(F.lit(1)).alias("n"), *[F.avg(n).alias(n) for n in names], *[F.avg(F.col(a) * F.col(b)).alias(f"{a}_{b}") for a, b in pairs]
        )
        moments = moments.select("lang", "source", "n", F.array(*names).alias("mean"), F.array(*[f"{a}_{b}" for a, b in pairs]).alias("square"))
        groups = moments.mapInPandas(_estimates, schema)
    return checkpointed(groups)


def same_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Join the one row of each language and source to all its documents."""
    groups = groups.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    match = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    return rows.join(groups, match).drop("_lang", "_source")


def with_distance(vectors: DataFrame, groups: DataFrame) -> DataFrame:
    return same_group(vectors, groups).withColumn("distance", _distance(list(STATISTICS))).drop("center", "precision")


def quality_rules(docs: DataFrame) -> DataFrame:
    """One row for each document: its counts, ``base_failed``, ``distance`` and the verdict ``kept``.

    ``docs`` needs ``doc_id, text, lang, source``; other columns are ignored.  The
    fixed rules reject documents of fewer than 10 words or with more than a fifth of
    their words in repeated five-word windows; the rest is judged by its distance.
    A NULL or empty text has no words and so fails.  Needs ``spark.checkpoint.dir``.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    columns = ["doc_id", F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"), "text"]
    schema = f"doc_id {id_type}, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS)
    shares = {
        name: (F.col(top) + F.lit(share * weight)) / (F.col(bottom) + F.lit(weight)) for name, (top, bottom, share, weight, _) in STATISTICS.items()
    }
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    vectors = checkpointed(docs.select(*columns).mapInArrow(_counted, schema).withColumn("base_failed", failed).withColumns(shares))
    judged = with_distance(vectors, robust_estimates(vectors.where("not base_failed")))
    kept = vectors.where("base_failed").withColumn("distance", F.lit(None).cast("double")).unionByName(judged.where("not base_failed"))
    return kept.withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= LIMIT))


def quality_rules_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts and verdicts of ``documents``."""
    rules = quality_rules(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return rules.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
