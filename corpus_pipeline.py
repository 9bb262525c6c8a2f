"""Prepare ``documents`` for training: a chain of stages, each over all that the one before has kept.

Toxic documents go first, then those that the quality rules reject, then all but
one of each group of near duplicates.  Personal data in the rest is masked, and
the texts are packed into training sequences.

Every row is a document of its own: ids may be missing or repeated.  A NULL or empty
text fails the quality rules.  Columns beside those that a stage needs are kept, and
an empty table gives an empty result.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.llm.near_duplicates import near_duplicates
from bankmart.llm.packing import pack_documents
from bankmart.llm.personal_data import mask_personal_data
from bankmart.llm.quality import quality_rules
from bankmart.llm.toxicity import detect_toxicity


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row as ``doc_id``: its file and its place in it."""
    rows = docs.withColumns({"_file": F.col("_metadata.file_path"), "_place": F.col("_metadata.row_index")})
    names = [r[0] for r in rows.select("_file").distinct().orderBy("_file").collect()]
    # an Arrow table needs no Python worker on the executors
    files = spark.createDataFrame(pa.table({"_number": pa.array(range(len(names)), pa.int64()), "_file": pa.array(names, pa.string())}))
    return rows.join(F.broadcast(files), "_file").withColumn("doc_id", F.shiftleft("_number", 40) + F.col("_place")).drop("_file", "_place", "_number")


def _only(docs: DataFrame, numbered: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose numbers are in ``kept``."""
    own = numbered.withColumnRenamed("doc_id", "_row").withColumn("doc_id", F.col("_own_id"))
    return own.join(kept.select(F.col("doc_id").alias("_row")), "_row", "left_semi").select(*docs.columns)


def _keep(spark: SparkSession, docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``judge`` keeps.

    It sees every row under a number of its own, so rows without an id and rows that
    repeat one are judged by themselves.
    """
    numbered = _numbered(spark, docs.withColumn("_own_id", F.col("doc_id")))
    return _only(docs, numbered, judge(numbered.drop("_own_id")))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that a machine trained on ``labels`` does not find toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return _keep(spark, docs, lambda rows: detect_toxicity(rows, docs, labels).where("predicted = 0"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return _keep(spark, docs, lambda rows: quality_rules(rows).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one row of exact repeats."""
    return _keep(spark, docs, lambda rows: near_duplicates(rows).where("kept"))


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data and the words that give it away."""
    return mask_personal_data(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the texts out to training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's result is written to a new folder below ``spark.checkpoint.dir`` and read again.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder.rstrip('/')}/corpus-{uuid.uuid4().hex}/{k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
