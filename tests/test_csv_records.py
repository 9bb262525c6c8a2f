"""Large CSV files are read by several tasks, also where quoted text holds line breaks."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType
from bankmart.sources.csv_records import csv_records

SCHEMA = StructType().add("id", IntegerType()).add("note", StringType()).add("tail", StringType())


@pytest.fixture
def small_splits(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def written(path, rows, end):
    """A file written by Python's own CSV writer."""
    text = io.StringIO(newline="")
    out = csv.writer(text, lineterminator=end)
    out.writerow(SCHEMA.names)
    out.writerows(rows)
    path.write_bytes(text.getvalue().encode())


def test_positions_keep_the_order_of_the_file(spark, small_splits, tmp_path):
    rows = [(i, "a\nb" * (i % 70), "") for i in range(80)]
    written(tmp_path / "one.csv", rows, "\n")
    found = csv_records(spark, str(tmp_path)).orderBy("_file", "_block", "_row").select(F.split("record", ",")[0]).collect()
    assert [r[0] for r in found] == ["id", *[str(i) for i, _, _ in rows]]
