"""CSV records whose quoted text holds line breaks, read by many tasks.

Spark splits a large text file at line breaks, also at those inside quotes.  A line
break ends a record only if an even number of quotes lies before it, so one pass
counts the quotes of every split.  From these counts each task knows whether its
split begins inside quotes, and joins the lines of its records.  Only records that
are cut by the edge of a split are put together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_PIECES = "_file string, _block bigint, _row bigint, record string, begins boolean, ends boolean"
#: Fields without stray quotes, as a whole record.
_FIELD = r'(?:"(?:[^"]|"")*+"|[^",\r\n]*+)'
_WELL_QUOTED = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


class _Split:
    """The records of one split, from lines that arrive in batches."""

    def __init__(self, file: str, block: int, inside: bool):
        self.file, self.block, self.begins, self.row = file, block, not inside, 0
        self.odd = int(inside)
        self.waiting: list[pa.Array] = []

    def add(self, lines: pa.Array) -> Iterator[pa.RecordBatch]:
        quotes = pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)
        odd = (np.cumsum(quotes) + self.odd) % 2
        self.odd = int(odd[-1])
        last = np.flatnonzero(odd == 0) + 1
        if not len(last):
            self.waiting.append(lines)
            return
        held = sum(map(len, self.waiting))
        whole = pa.concat_arrays([*self.waiting, lines[: int(last[-1])]])
        self.waiting = [lines[int(last[-1]) :]] if last[-1] < len(lines) else []
        yield self._pieces(whole, np.concatenate([[0], last + held]), True)

    def rest(self) -> Iterator[pa.RecordBatch]:
        if self.waiting:
            lines = pa.concat_arrays(self.waiting)
            yield self._pieces(lines, np.array([0, len(lines)]), False)

    def _pieces(self, lines: pa.Array, edges: np.ndarray, ends: bool) -> pa.RecordBatch:
        n = len(edges) - 1
        text = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(edges, pa.int64()), lines), "\n")
        begins = np.ones(n, bool)
        begins[0], self.begins = self.begins, True
        rows = np.arange(self.row, self.row + n)
        self.row += n
        columns = [pa.array([self.file] * n, pa.string()), pa.array(np.full(n, self.block)), pa.array(rows), text.cast(pa.string()), pa.array(begins), pa.array(np.full(n, ends))]
        return pa.RecordBatch.from_arrays(columns, ["_file", "_block", "_row", "record", "begins", "ends"])


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines (``_file, _block, inside, line``) in file order to records and pieces of records."""
    split = None
    for batch in batches:
        if not batch.num_rows:
            continue
        files, blocks, inside, lines = batch.columns
        moved = np.asarray(pc.or_(pc.not_equal(files[1:], files[:-1]), pc.not_equal(blocks[1:], blocks[:-1])).to_numpy(zero_copy_only=False), bool)
        edges = [0, *(np.flatnonzero(moved) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            file, block = files[a].as_py(), blocks[a].as_py()
            if split is None or (split.file, split.block) != (file, block):
                if split is not None:
                    yield from split.rest()
                split = _Split(file, block, inside[a].as_py())
            yield from split.add(lines[a:b])
    if split is not None:
        yield from split.rest()


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``_file, _block, _row, record``: every CSV record of the files, header lines included.

    The first three columns order the records as they stand in the files.  Lines end with
    ``\\n`` or ``\\r\\n``, and a quote inside quoted text is doubled.  Empty lines are left
    out.  Text whose quotes are never closed, or a quote inside unquoted text next to a line
    break, fails the load, because the end of a record would be a guess.
    """
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block")]
    lines = spark.read.option("lineSep", "\n").text(path).select(*place, F.col("value").alias("line"))
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    # one row for each split of up to spark.sql.files.maxPartitionBytes, which is small enough to broadcast
    splits = lines.groupBy("_file", "_block").agg(F.sum(quotes).alias("n"))
    until = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, 0)
    splits = splits.withColumn("until", F.sum("n").over(until))
    splits = splits.select("_file", "_block", ((F.col("until") - F.col("n")) % 2 == 1).alias("inside"), (F.col("until") % 2 == 1).alias("open"))

    def pieces(of: DataFrame, how: str) -> DataFrame:
        known = lines.join(F.broadcast(of), ["_file", "_block"], how)
        return known.select("_file", "_block", F.coalesce("inside", F.lit(False)).alias("inside"), "line").mapInArrow(_join_lines, _PIECES)

    names = ["_file", "_block", "_row", "record"]
    whole = pieces(splits.where("inside"), "left").where("begins AND ends").select(*names)
    # most files have no such split, and then Spark skips this branch
    cut = pieces(splits.where("inside OR open"), "inner").where("NOT (begins AND ends)")
    order = Window.partitionBy("_file").orderBy("_block", "_row")
    cut = cut.withColumn("number", F.sum(F.col("begins").cast("long")).over(order))
    joined = cut.groupBy("_file", "number").agg(F.array_sort(F.collect_list(F.struct("_block", "_row", "record"))).alias("p"), F.bool_or("ends").alias("closed"))
    text = F.when(F.col("closed"), F.array_join("p.record", "\n")).otherwise(F.raise_error(F.concat(F.col("_file"), F.lit(": quoted text is never closed"))))
    joined = joined.select("_file", F.col("p")[0]["_block"].alias("_block"), F.col("p")[0]["_row"].alias("_row"), text.alias("record"))
    records = whole.unionByName(joined).withColumn("record", F.regexp_replace("record", r"\r\z", "")).where("record <> ''")
    sound = ~F.contains("record", F.lit("\n")) | F.col("record").rlike(_WELL_QUOTED)
    stray = F.raise_error(F.concat(F.col("_file"), F.lit(": a quote inside unquoted text, near "), F.substring("record", 1, 80)))
    return records.withColumn("record", F.when(sound, F.col("record")).otherwise(stray))
