"""Operators checked against brute-force versions on small rows with a hot key."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bankmart.operators import graph
from bankmart.operators.graph import connected_components
from bankmart.operators.ordering import rank_global, row_number_global
from bankmart.operators.sequence import previous_value, running_total, sessionize, trailing_window
from bankmart.operators.sketches import heavy_hitters
from bankmart.operators.upsert import LoadCheckError, check_unique_keys, insert_missing, upsert
from bankmart.operators.versions import first_by_columns, first_by_position, latest_per_key


def events(n=600, seed=3):
    rnd = random.Random(seed)
    t0 = datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        key = 1 if rnd.random() < 0.4 else rnd.randint(2, 12)  # key 1 is hot
        ts = t0 + timedelta(minutes=rnd.randint(0, 60 * 24 * 6))
        rows.append((i, key, ts, Decimal(rnd.randint(-500, 500)) / 4))
    rows.append((n, 99, t0, Decimal("1.00")))  # a key with a single row
    rows.append((n + 1, 1, rows[0][2], Decimal("2.50")))  # a tie on the timestamp
    return rows


def test_latest_and_first_by_columns(spark):
    feed = spark.createDataFrame(
        [(1, datetime(2024, 1, 1), "PENDING"), (1, datetime(2024, 1, 3), "SUCCESS"), (1, datetime(2024, 1, 3), "SUCCESS"), (2, datetime(2024, 1, 2), None)],
        "id long, landed_at timestamp_ntz, status string",
    )
    got = {r.id: r.status for r in latest_per_key(feed, "id", "landed_at").collect()}
    assert got == {1: "SUCCESS", 2: None}
    people = spark.createDataFrame([(7, None, "b"), (7, "a", None), (7, "a", "c"), (8, None, None)], "id long, x string, y string")
    got = {r.id: (r.x, r.y) for r in first_by_columns(people, ["id"]).collect()}
    assert got == {7: ("a", "c"), 8: (None, None)}


def test_first_by_position_keeps_file_order(spark):
    df = spark.createDataFrame([("b", 1, "first"), ("a", 2, "x"), ("b", 3, "second"), (None, 4, "n1"), (None, 5, "n2")], "k string, _row long, v string")
    got = {r.k: r.v for r in first_by_position(df.withColumn("_file", F.lit("f")), ["k"], ["_file", "_row"]).collect()}
    assert got == {"a": "x", "b": "first", None: "n1"}


def test_running_total_matches_window(spark):
    df = spark.createDataFrame(events(), "id long, key long, ts timestamp_ntz, v decimal(15,2)")
    got = running_total(df, "key", ["ts", "id"], "v", F.date_trunc("hour", "ts"), "run")
    want = df.withColumn("run", F.sum("v").over(Window.partitionBy("key").orderBy("ts", "id").rowsBetween(Window.unboundedPreceding, 0)))
    assert sorted((r.id, r.run) for r in got.collect()) == sorted((r.id, r.run) for r in want.collect())


def test_previous_value_matches_lag(spark):
    df = spark.createDataFrame(events(seed=11), "id long, key long, ts timestamp_ntz, v decimal(15,2)")
    got = previous_value(df, "key", ["ts", "id"], "v", F.date_trunc("hour", "ts"), "prev")
    want = df.withColumn("prev", F.lag("v").over(Window.partitionBy("key").orderBy("ts", "id")))
    assert sorted((r.id, r.prev) for r in got.collect()) == sorted((r.id, r.prev) for r in want.collect())


def test_sessionize_matches_brute_force(spark):
    rows = events(seed=5)
    df = spark.createDataFrame(rows, "id long, key long, ts timestamp_ntz, v decimal(15,2)")
    got = {r.id: r.session_start for r in sessionize(df, "key", "ts", 30 * 60, F.to_date("ts")).collect()}
    pdf = pd.DataFrame(rows, columns=["id", "key", "ts", "v"]).sort_values(["key", "ts", "id"])
    want = {}
    for _, g in pdf.groupby("key"):
        start, prev = None, None
        for r in g.itertuples():
            if prev is None or (r.ts - prev) > timedelta(minutes=30):
                start = r.ts
            want[r.id] = start
            prev = r.ts
    assert {k: pd.Timestamp(v) for k, v in got.items()} == {k: pd.Timestamp(v) for k, v in want.items()}


def test_trailing_window_matches_brute_force(spark):
    rows = events(seed=9)
    df = spark.createDataFrame(rows, "id long, key long, ts timestamp_ntz, v decimal(15,2)")
    got = trailing_window(df, "key", "ts", 24 * 3600, {"n": F.lit(1), "s": F.col("v")})
    got = {r.id: (r.n, r.s) for r in got.collect()}
    want = {}
    for i, k, t, _ in rows:
        inside = [r for r in rows if r[1] == k and t - timedelta(hours=24) < r[2] <= t]
        want[i] = (len(inside), sum((r[3] for r in inside), Decimal(0)))
    assert got == want


def test_global_rank_and_row_number(spark):
    vals = [(i, v) for i, v in enumerate([5, 3, 3, None, 9, 1, 3, 5, 5, 5, 2] * 7)]
    df = spark.createDataFrame(vals, "id long, m long")
    got = {r.id: r.rank for r in rank_global(df, "m", ascending=False).collect()}
    s = pd.Series([v for _, v in vals], dtype="float")
    want = s.rank(method="min", ascending=False, na_option="bottom").astype(int).tolist()
    assert [got[i] for i in range(len(vals))] == want
    nums = {r.id: r.row_number for r in row_number_global(df, [F.col("id").desc()]).collect()}
    assert nums == {i: len(vals) - i for i in range(len(vals))}


def test_upsert_keeps_keys_and_overwrites_nulls(spark):
    first = spark.createDataFrame([(10, "a", "x"), (20, "b", "y")], "id long, name string, city string")
    d1 = upsert(None, first, ["id"], "k")
    keys1 = {r.id: r.k for r in d1.collect()}
    second = spark.createDataFrame([(20, "B", None), (30, "c", "z")], "id long, name string, city string")
    d2 = {r.id: r for r in upsert(d1, second, ["id"], "k").collect()}
    assert d2[10].k == keys1[10] and d2[10].name == "a"
    assert d2[20].k == keys1[20] and d2[20].name == "B" and d2[20].city is None
    assert d2[30].k not in keys1.values()
    assert len({r.k for r in d2.values()}) == 3


def test_key_checks_reject_repeats_and_nulls(spark):
    with pytest.raises(LoadCheckError):
        check_unique_keys(spark.createDataFrame([(1,), (1,)], "id long"), ["id"], "t")
    with pytest.raises(LoadCheckError):
        check_unique_keys(spark.createDataFrame([(1,), (None,)], "id long"), ["id"], "t")


def test_insert_missing_never_changes_old_rows(spark):
    old = spark.createDataFrame([(1, False)], "d long, hol boolean")
    new = spark.createDataFrame([(1, True), (2, True)], "d long, hol boolean")
    assert sorted(insert_missing(old, new, ["d"]).collect()) == [(1, False), (2, True)]


@pytest.mark.parametrize("task_edges", [1_000_000, 20])
def test_connected_components_match_union_find(spark, monkeypatch, task_edges):
    monkeypatch.setattr(graph, "TASK_EDGES", task_edges)
    rnd = random.Random(1)
    edges = [(f"a{rnd.randint(0, 40):02d}", f"d{rnd.randint(0, 25):02d}") for _ in range(60)] + [("a50", "a51"), ("a51", "a52")]
    # one very large component: a long chain in random order, and a hub
    chain = [f"c{k:03d}" for k in range(150)]
    rnd.shuffle(chain)
    edges += [*zip(chain, chain[1:]), *[("c070", f"h{k:03d}") for k in range(150)]]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    assert got == {n: find(n) for n in parent}
    odd = spark.createDataFrame([(1, 1), (None, 2), (3, None)], "src long, dst long")
    assert connected_components(odd).count() == connected_components(odd.limit(0)).count() == 0


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(4)
    vals = [1] * 3000 + [2] * 120 + [3] * 85 + [rnd.randint(10, 5000) for _ in range(6800)]
    df = spark.createDataFrame([(v,) for v in vals], "a long").repartition(8)
    got = {r.a: r.approx_count for r in heavy_hitters(df, "a", 0.01, 0.001).collect()}
    n = len(vals)
    assert 1 in got and 2 in got and 3 not in got
    for k, est in got.items():
        true = vals.count(k)
        assert true >= (0.01 - 0.001) * n
        assert abs(est - true) <= 0.001 * n
