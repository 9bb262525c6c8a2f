"""Lookups of a table with half of its rows on one key: right results, and no task with most of the rows."""

from pyspark.sql import functions as F

from bankmart.operators.skew import heavy_keys, lookup


def test_lookup_spreads_heavy_keys(spark):
    n = 40_000
    key = F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 20 == 1, F.lit(None)).otherwise(F.col("id") % 5000)
    rows = spark.range(0, n, 1, 8).select(F.col("id").alias("row"), key.cast("long").alias("k"), (F.col("id") % 3).alias("other"))
    dimension = spark.range(4000).select(F.col("id").alias("k"), (F.col("id") * 10).alias("value"))
    heavy = heavy_keys(rows, ["k", "other"])
    assert heavy["k"] == [7] and sorted(heavy["other"]) == [0, 1, 2]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = lookup(rows, dimension, "k", heavy["k"])
        got = {r.row: (r.k, r.value) for r in found.collect()}
        per_task = [r["n"] for r in found.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("n")).collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    plain = lambda i: 7 if i % 2 == 0 else None if i % 20 == 1 else i % 5000
    assert got == {i: (plain(i), plain(i) * 10 if plain(i) is not None and plain(i) < 4000 else None) for i in range(n)}
    assert max(per_task) <= 2 * sorted(per_task)[len(per_task) // 2]
    assert heavy_keys(rows.limit(0), ["k"]) == {"k": []}


def test_lookup_sends_no_growing_dimension_to_the_driver(spark, tmp_path):
    spark.range(4000).select(F.col("id").alias("k"), (F.col("id") * 10).alias("value")).write.parquet(f"{tmp_path}/dimension")
    rows, dimension = spark.range(9000).select(F.col("id").alias("k")), spark.read.parquet(f"{tmp_path}/dimension")
    found = lookup(rows, dimension, "k", [])
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r.k: r.value for r in found.collect()} == {k: k * 10 if k < 4000 else None for k in range(9000)}
