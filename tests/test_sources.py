"""CSV landing files, the versioned store and report export."""

import os
import tempfile

import pytest
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType
from bankmart.sources.store import TableStore


def write_text(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "part.csv"), "w") as f:
        f.write(text)
    return folder


SCHEMA = StructType([StructField("id", IntegerType()), StructField("name", StringType()), StructField("born", DateType())])


def test_store_switches_tables_together_and_keeps_old_versions(spark):
    root = tempfile.mkdtemp(prefix="store-")
    store = TableStore(spark, root)
    store.ensure({"t": "x long"})
    assert store.read("t").count() == 0
    first = store.write({"t": spark.range(3).toDF("x"), "u": spark.range(1).toDF("x")})
    second = store.stage({"t": spark.range(5).toDF("x")})
    assert store.read("t").count() == 3
    store.publish(second)
    assert store.read("t").count() == 5 and store.read("u").count() == 1
    assert os.path.exists(first["t"].replace("file:", ""))
