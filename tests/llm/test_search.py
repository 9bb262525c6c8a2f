"""Searches over documents, vectors and conversations against brute force, on small tables with odd rows.

All texts and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from bankmart.llm import lexical, pivots, prefixes


def brute_force_ranking(docs, items, k):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = {a: a + 32 for a in range(65, 91)}
    split = lambda text: term.findall((text or "").translate(lower))
    counts = [(i, Counter(split(t))) for i, t in docs if i is not None]
    n, length = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = []
    for item in {i for i, _ in items}:
        wanted = Counter(t for text in {t for i, t in items if i == item} for t in split(text))
        scores = []
        for i, c in counts:
            size = 25 + 75 * sum(c.values()) * n // length if length else 25
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
            s = sum(r * weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * size)) for t, r in wanted.items() if t in c)
            if s > 0:
                scores.append((-s, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=repr)


def test_ranked_search_matches_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(3)
    vocabulary = ["a", "ab", "Ab", "b", "é", "ÉA", "漢字", "x1", "don", "t", "the", "🙂", "12", "aba"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", "-", "\n", "'", ". "]) for _ in range(n))
    docs = [(k, text(rng.integers(0, 30))) for k in range(150)]
    docs += [(200 + k, docs[7][1]) for k in range(40)]  # copies with equal scores
    docs += [(None, "ab ab"), (500, None), (501, ""), (502, "!?"), (503, "ab " * 50_000), (504, "x" * 70_000), (7, "aba once more")]
    items = [(k, text(6)) for k in range(12)] + [(20, None), (21, "nowhere"), (22, ""), (None, "ab b"), (3, "a second text"), (3, "a second text"), (23, "the the the")]
    made = spark.createDataFrame([(i, t, 1, None) for i, t in docs], "doc_id long, text string, term int, score string").repartition(5)
    wanted = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, rank int")
    want = brute_force_ranking(docs, items, 10)
    assert sorted(map(tuple, lexical.ranked_search(made, wanted).collect()), key=repr) == want
    monkeypatch.setattr(lexical, "AUTOMATON_BYTES", 400)  # several blocks of items
    assert sorted(map(tuple, lexical.ranked_search(made, wanted).collect()), key=repr) == want
    assert lexical.ranked_search(made.where("false"), wanted).count() == lexical.ranked_search(made, wanted.where("false")).count() == 0


def brute_force_products(rows, asks, k):
    out = []
    for i, q in {i: min(v for j, v in rows if j == i) for i, _ in rows if asks(i)}.items():
        scores = sorted((-sum(int(a) * int(b) for a, b in zip(q, v)), j) for j, v in rows if j != i)[:k]
        out += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores, 1)]
    return sorted(out)


def test_highest_products_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(4)
    centers = rng.integers(-1000, 1000, (12, 6))
    rows = [(i, (centers[i % 12] * (1 + i % 3) + rng.integers(-30, 30, 6)).tolist()) for i in range(500)]
    rows += [(600 + i, rows[20][1]) for i in range(90)] + [(700, [0] * 6), (20, rows[1][1]), (701, rows[3][1]), (701, rows[3][1])]
    odd = [(800, None), (801, [1, None, 1, 1, 1, 1]), (None, [1] * 6), (820, [5] * 4)]
    made = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id long, embedding array<long>, annulus int").repartition(5)
    got = lambda df, k=10: sorted(map(tuple, pivots.highest_products(df, F.col("vec_id") % 20 == 0, k).collect()))
    want = brute_force_products(rows, lambda i: i % 20 == 0, 10)
    assert got(made) == want
    monkeypatch.setattr(pivots, "ANNULUS_ROWS", 20)  # many annuli, one of them in several parts
    assert got(made) == want
    few = spark.createDataFrame(rows[:4], "vec_id long, embedding array<long>")
    assert got(few) == brute_force_products(rows[:4], lambda i: i % 20 == 0, 10)
    large = [(i, [x * (1 << 19) for x in v]) for i, v in rows[:60]]
    assert got(spark.createDataFrame(large, "vec_id long, embedding array<long>"), 3) == brute_force_products(large, lambda i: i % 20 == 0, 3)
    assert got(made.where("false")) == got(made.where("embedding is null")) == []


def test_a_query_skips_annuli_that_cannot_hold_its_best(spark):
    rng = np.random.default_rng(5)
    centers = rng.normal(size=(30, 8)) * 1000
    x = np.repeat(centers, 40, axis=0) + rng.normal(size=(1200, 8)) * 10
    length = np.sqrt((x**2).sum(axis=1).max())
    marks = pivots.Pivots.pick(x, length, 30)
    distance = marks.distances(x, marks.heights(x, length))
    nearest = distance.argmin(axis=1)
    near = distance.min(axis=1)
    each = np.unique(nearest)
    index = pivots.Index(marks, each, *(np.array([f(near[nearest == p]) for p in each]) for f in (len, min, max)))
    most, products = index.most(x), x @ x.T
    for row, p in enumerate(each):
        assert (products[:, nearest == p].max(axis=1) <= most[:, row]).all()
    tenth = np.sort(products, axis=1)[:, -10]
    assert (most >= tenth[:, None]).mean() < 0.5


def brute_force_trie(convs):
    """``convs`` maps each conversation to its turns."""
    members = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = []
    for node, own in members.items():
        below = [x for x in members if x[: len(node)] == node]
        children = [x for x in below if len(x) == len(node) + 1]
        leaves = [x for x in below if not any(len(y) == len(x) + 1 and y[: len(x)] == x for y in below)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x)
        ends = ",".join(map(str, sorted(c for c in own if len(convs[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(own), len(node), parent, len(own), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def test_prefix_trie_matches_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(6)
    say = lambda: (str(rng.choice(["user", "bot"])), str(rng.choice(["hi", "é", "", "ok then"])))
    convs = {int(c): [say() for _ in range(rng.integers(0, 7))] for c in rng.permutation(160)}
    convs |= {300 + c: convs[5] + [("user", "x" * 5000)] * 3 for c in range(60)}  # a very common conversation
    convs |= {1000: [("user", f"turn {k}") for k in range(300)], 1001: [("user", f"turn {k}") for k in range(150)]}
    rows = [(c, k if k else None, role or None, text or None, 1) for c, turns in convs.items() for k, (role, text) in enumerate(turns)]
    schema = "conv_id long, turn int, role string, text string, depth int"
    made = spark.createDataFrame([*rows, (None, 1, "user", "hi", 1)], schema).repartition(6)
    ids = spark.createDataFrame([(c, 1) for c in [*convs, None]], "conv_id long, one int")
    want = brute_force_trie(convs)
    got = lambda *a: sorted(map(tuple, prefixes.prefix_trie(*a).collect()), key=repr)
    assert got(made, ids) == want
    # a sketch with far too few counters proves little and changes nothing
    monkeypatch.setattr(prefixes, "MOST_BITS", 8)
    assert got(made) == brute_force_trie({c: turns for c, turns in convs.items() if turns})
    assert got(made.where("false")) == []
    assert got(made.where("false"), ids.where("conv_id < 3")) == brute_force_trie({0: [], 1: [], 2: []})
