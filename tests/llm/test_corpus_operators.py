"""Corpus operators on small hand-made tables, against brute force, public tokenizers and round trips.

All texts, addresses, numbers and insults here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import math
import os
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bankmart.llm import bpe, html, language, likelihood, near_duplicates, neighbours, packing, personal_data, quality, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, spans string, row long, label string"


def words(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghijkmnop"), rng.integers(2, 7))) for _ in range(n))


TEXTS = [
    None,
    "",
    " \n\t ",
    "one two",
    "ONE two",
    words(1, 60),
    words(1, 60) + " more",
    words(1, 60),
    words(2, 40) + "\n" + words(2, 40),
    "é漢🙂 don't 12.5 " * 30,
    "x" * 70_000,
    "a b " * 9000,
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, NULLs in every other column, and columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None if i % 3 else "en", None, "own", i, None) for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer_dir():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_near_duplicates_match_brute_force(spark, docs):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs, words=4).collect()}
    sets = {}
    for i, text in enumerate(TEXTS):
        w = WORD.findall((text or "").lower())
        sets[i] = {tuple(w[k : k + 4]) for k in range(len(w) - 3)} if len(w) > 3 else ({tuple(w)} if w else set())
    first = {i: min(j for j in sets if i == j or sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])) for i in sets}
    assert got == {i: (len(sets[i]), first[i], first[i] == i) for i in sets}
    assert near_duplicates.near_duplicates(docs.where("false")).count() == 0


def test_a_split_group_of_near_copies_stays_together(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 10)
    base = words(5, 200).split()
    rows = [(k, " ".join([*base[:k], f"edit{k}", *base[k + 1 :]])) for k in range(60)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in got.collect()} == {0}


def test_documents_with_a_shared_passage_stay_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 10)
    largest, confirmed = [], near_duplicates._confirmed

    def counted(docs, blocks, *rest):
        largest.append(blocks.groupBy("group", "block").count().agg(F.max("count")).first()[0])
        return confirmed(docs, blocks, *rest)

    monkeypatch.setattr(near_duplicates, "_confirmed", counted)
    passage = words(6, 150)
    rows = [(k, f"{passage} {words(100 + k, 22)}") for k in range(150)]
    rows += [(1000 + k, f"{rows[k][1]} {words(500 + k, k % 5)}") for k in range(0, 150, 3)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in got.collect()} == {k: k % 1000 for k, _ in rows}
    assert max(largest) < 40


def test_byte_pairs_match_the_public_library_and_decode(docs, tokenizer_dir):
    import tiktoken

    file = os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    with open(file, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    public = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = bpe.encode(docs, file)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: public.encode_ordinary(t or "") for i, t in enumerate(TEXTS)}
    assert {r.doc_id: bytes(r.bytes).decode() for r in bpe.decode(encoded, file).collect()} == {i: t or "" for i, t in enumerate(TEXTS)}


def test_packing_places_every_token_once_without_padding(docs, tokenizer_dir):
    from tokenizers import Tokenizer

    file = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    model = Tokenizer.from_file(file)
    pieces = packing.pack_documents(docs, file, sequences=4).toPandas()
    for i, text in enumerate(TEXTS):
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 1], np.uint32)
        own = pieces[pieces.doc_id == i].sort_values("start")
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist() and own.length.sum() == len(ids) == own.doc_tokens.iloc[0]
        assert all(zlib.crc32(ids[a : a + n].tobytes()) == c for a, n, c in zip(own.start, own.length, own.ids_crc32))
    for _, own in pieces.groupby("sequence_id"):
        own, total = own.sort_values("offset"), own.length.sum()
        assert own.offset.tolist() == (own.length.cumsum() - own.length).tolist() and total <= 2048 and total & (total - 1) == 0


def test_personal_data_spans_and_masks(spark):
    rows = [
        (0, None, "own"),
        (1, "é a@b.co_x@y.zz 1.2.3.4.5 300.1.1.1", "own"),
        (2, "4111 1111 1111 1111 or 4111111111111112 or +1 (555) 010-9999", "own"),
        *[(9 + k, f"{words(k, 12)} quorbex {words(k + 50, 3)} jo@corp.example {words(k + 90, 12)}", "own") for k in range(6)],
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _masked string")
    found = {r.doc_id: [(personal_data.KINDS[s.rank], s.start, s.end) for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert found[0] == [] and found[1] == [("email", 2, 8), ("email", 8, 15), ("ip", 16, 23)]
    assert found[2] == [("card", 0, 19), ("phone", 43, 60)]
    assert all("removed" in [s[0] for s in found[9 + k]] for k in range(6))
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs.drop("_masked")).collect()}
    assert masked[0] is None and masked[2] == "[CARD] or 4111111111111112 or [PHONE]" and "quorbex" not in masked[9]


def test_quality_counts_match_brute_force(docs):
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) for r in quality.quality_rules(docs).collect()}
    for i, text in enumerate(TEXTS):
        w = WORD.findall(text or "")
        seen = Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        repeated = {k + j for k in range(len(w) - 4) if seen[tuple(w[k : k + 5])] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert got[i] == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))


def test_quality_rejects_an_outlier_and_keeps_the_bulk(spark):
    rows = [(k, words(k, 80).capitalize() + ".", "en", "a") for k in range(60)] + [(99, "### ".join(words(99, 80).split()), "en", "a")]
    got = {r.doc_id: r.kept for r in quality.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert not got.pop(99) and all(got.values())


def test_likelihood_matches_counts_and_sums_over_segmentations(docs, tokenizer_dir):
    file = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    got = {r.doc_id: r for r in likelihood.likelihood(docs, docs.where("doc_id % 2 = 0"), file).collect()}
    tokens = [[*WORD.findall((t or "").lower()), None] for t in TEXTS]
    counts = Counter(w for i, t in enumerate(tokens) if i % 2 == 0 for w in t)
    low = sum(counts.values()) + len(counts) + 1
    for i, t in enumerate(tokens):
        assert (got[i].n_tokens, got[i].n_known) == (len(t), sum(counts[w] > 0 for w in t))
        assert math.isclose(got[i].base_score, sum(math.log10((counts[w] + 1) / low) for w in t), rel_tol=1e-9)
        assert got[i].score < 0
    model = likelihood.Lattice.load(file)

    def brute(rest: bytes) -> float:
        if not rest:
            return 1.0
        total = math.exp(model.log_p[rest[0]]) * brute(rest[1:])
        for n in range(1, len(rest) + 1):
            piece = model.table.find(np.array([likelihood._piece_key(rest[:n])], np.uint64))[0]
            total += math.exp(model.log_p[piece]) * brute(rest[n:]) if piece >= 0 else 0
        return total

    word = np.frombuffer(b"banking", np.uint8)
    assert math.isclose(model.score(word, np.array([0]), np.array([7]))[0], math.log(brute(b" banking")), rel_tol=1e-9)


def test_network_gradients_match_differences():
    network = language.ByteNetwork(3, hidden=4, seed=1)
    network.p = {k: v.astype(np.float64) for k, v in network.p.items()}
    text, length, label = np.array([[97, 98, 99], [100, 97, 0]]), np.array([3, 2]), np.array([0, 2])

    def loss() -> float:
        p = network.positions(text, length)
        return -sum(math.log(p[t, n, label[n]]) for n in range(2) for t in range(length[n])) / length.sum()

    for name, gradient in network.gradients(text, length, label).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        network.p[name][at] += 1e-4
        up = loss()
        network.p[name][at] -= 2e-4
        assert math.isclose((up - loss()) / 2e-4, gradient[at], rel_tol=0.02, abs_tol=1e-4)
        network.p[name][at] += 1e-4


def test_languages_are_told_apart(spark):
    rng = np.random.default_rng(3)
    text = lambda letters: " ".join("".join(rng.choice(list(letters), 6)) for _ in range(40))
    rows = [(k, text("abcdeg" if k % 2 else "stuvwé"), "aa" if k % 2 else "bb") for k in range(60)] + [(90, None, None), (91, "12 - 7", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language.identify_languages(docs, docs.where("doc_id < 40")).collect()}
    assert got == {r[0]: r[2] or "und" for r in rows}


def test_toxicity_tolerates_inserted_characters(spark):
    insults = ["grumblor", "snarfwit"]
    rows = [(k, f"{words(k, 15)} {insults[k // 2 % 2]} {words(k + 500, 15)}" if k % 2 else words(k, 30)) for k in range(120)]
    rows += [(900, f"{words(900, 10)} grum-blor"), (901, f"{words(901, 10)} g r u m b l o r"), (902, words(902, 30)), (903, None), (904, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.where("doc_id < 120").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    got = {r.doc_id: r.predicted for r in toxicity.detect_toxicity(docs, docs, labels).collect()}
    assert got == {i: int(i < 120 and i % 2 == 1 or i in (900, 901)) for i, _ in rows}


def test_toxicity_learns_insults_made_of_ordinary_words(spark):
    # made-up texts: both words also stand in clean texts, but never side by side
    def text(k: int, middle: str) -> str:
        return f"{words(k, 8)} {middle} {words(k + 500, 8)}"

    rows = [(k, text(k, "swallow gravel") if k % 2 else text(k, f"swallow {words(k + 900, 2)} gravel")) for k in range(160)]
    rows += [(1000, text(1000, "Swallow gravel")), (1001, text(1001, "swalow gravel")), (1002, text(1002, "gravel swallow")), (1003, "swallow"), (1004, ""), (1005, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.where("doc_id < 160").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    got = {r.doc_id: r.predicted for r in toxicity.detect_toxicity(docs, docs, labels).collect()}
    assert got == {i: int(i < 160 and i % 2 == 1 or i in (1000, 1001)) for i, _ in rows}


def test_articles_are_found_with_and_without_article_elements(spark):
    page = lambda body: f'<html><head><title>T</title><script>if (a < b) "</p>"</script></head><body><nav><a href="/">Home</a></nav>{body}<footer>&copy; x</footer></body></html>'
    rows = [(k, "http://a.example/", page(f'<div class="ad">Buy</div><article><h1>Head {k}</h1><p>One&amp;<b>two</b> \n three<p>Four<div class="comments"><p>me too</p></div></article>')) for k in range(3)]
    rows += [(10 + k, "http://b.example/x", page(f'<div id="sidebar">Links</div><div><p>{words(k, 30)}</p><p>{words(k + 9, 30)}</p></div>')) for k in range(3)]
    rows += [(20, None, None), (21, "http://c.example", "")]
    got = {r.page_id: r.text for r in html.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = {k: f"Head {k} One&two three Four" for k in range(3)} | {10 + k: f"{words(k, 30)} {words(k + 9, 30)}" for k in range(3)} | {20: "", 21: ""}
    assert got == want


def test_names_of_outer_and_inline_elements_keep_the_article(spark):
    pages = {
        "a": '<body><article><span class="share">Share</span><p>One <a class="x">two</a>, <span>three</span></p></article></body>',
        "b": '<body class="has-sidebar sidebar"><article><p>Four</p></article></body>',
        "c": '<body><div class="sidebar"><article><p>Five</p><div class="comments">me</div></article></div></body>',
        "d": '<body><div class="no-sidebar"><p>Six</p></div></body>',
    }
    rows = [(k, f"http://{k}.example/", v) for k, v in pages.items()]
    got = {r.page_id: r.text for r in html.extract_text(spark.createDataFrame(rows, "page_id string, url string, html string")).collect()}
    assert got == {"a": "One two, three", "b": "Four", "c": "Five", "d": "Six"}


def test_each_layout_of_a_host_keeps_its_article(spark):
    same = words(1, 60)
    rows = [(k, "http://a.example/", f"<body><article><p>{words(k, 30)}</p></article></body>", words(k, 30)) for k in range(6)]
    rows += [(10, "http://a.example/", f"<body><div><p>{words(10, 20)}</p></div></body>", words(10, 20))]
    rows += [(11, "http://a.example/", f"<body><section><h2>{words(11, 9)}</h2></section></body>", words(11, 9))]
    rows += [(20 + k, "http://b.example/", f"<body><p>{same} {k}</p></body>", f"{same} {k}") for k in range(6)]
    rows += [(30, None, "<body><article>One</article></body>", "One"), (31, "/x", "<body><div><p>Two</p></div></body>", "Two")]
    pages = spark.createDataFrame([r[:3] for r in rows], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in html.extract_text(pages).collect()} == {r[0]: r[3] for r in rows}


def test_copies_of_a_page_keep_their_text(spark):
    text = words(3, 50)
    menu = "<ul><li>Home</li></ul>"
    rows = [(k, "http://a.example/", f"<body>{menu}<div><p>{text}</p></div></body>") for k in range(6)]
    rows += [(10 + k, "http://b.example/", f"<body><b>{k}</b><div><p>{text}</p></div></body>") for k in range(6)]
    rows += [(20 + k, "http://c.example/", f"<body>{menu}<div><p>{words(k, 50)}</p></div></body>") for k in range(6)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in html.extract_text(pages).collect()} == {k: words(k - 20, 50) if k >= 20 else text for k, _, _ in rows}


def test_aligned_pages_tell_the_article_from_the_template(spark):
    """Made-up pages without ``article``: only the comparison of a host's pages shows what belongs to the template."""
    notice, offer = words(1, 12), words(2, 12)

    def paragraphs(k: int) -> list[str]:
        return [words(100 * k + 50 + i, 12) for i in range(2 + k % 3)]

    def page(k: int) -> str:
        # the teasers are longer than a short article, but there are always four
        teasers = "".join(f"<li>{words(9000 + 10 * k + i, 11)}</li>" for i in range(4))
        body = [notice, *paragraphs(k), offer]
        return f"<body><ul>{teasers}</ul><div>{''.join(f'<p>{p}</p>' for p in body)}</div></body>"

    rows = [(k, "http://a.example/", page(k)) for k in range(9)] + [(20, "http://b.example/", f"<body><div><p>{notice}</p><p>{offer}</p></div></body>")]
    got = {r.page_id: r.text for r in html.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {k: " ".join(paragraphs(k)) for k in range(9)} | {20: f"{notice} {offer}"}


def test_tags_that_are_never_closed_take_linear_time():
    for broken in ("<b ", "</ ", '<b "', "<script ", "<!", "<b '\"", "<"):
        start = time.process_time()
        found = list(html.blocks(f"<p>One</p>{broken * (1_000_000 // len(broken))}"))
        assert found[0] == ("p", "One") and time.process_time() - start < 2, broken


def test_neighbours_reach_the_recall_and_break_ties_by_id(spark):
    x = np.random.default_rng(2).normal(size=(1500, 16))
    x[700:900] = x[700]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, k=5).toPandas()
    assert got[got.query_id == 750].sort_values("rank").vec_id.tolist() == [700, 701, 702, 703, 704]
    hits = 0
    for q in range(0, 1500, 50):
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(1500), distance))[:5]
        own = got[got.query_id == q]
        hits += len(set(best) & set(own.vec_id))
        assert np.allclose(own.score, distance[own.vec_id])
    assert hits >= 0.9 * 30 * 5
    assert neighbours.nearest_neighbours(vectors.where("false"), F.lit(True)).count() == 0


@pytest.mark.parametrize("n", [1, 8, 60])
def test_small_tables_return_every_neighbour_due(spark, n):
    x = np.random.default_rng(n).normal(size=(n, 6))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {(r.query_id, r["rank"]): r.vec_id for r in neighbours.nearest_neighbours(vectors, F.col("vec_id") % 7 == 0).collect()}
    want = {}
    for q in range(0, n, 7):
        near = [i for i in np.argsort(((x - x[q]) ** 2).sum(axis=1)) if i != q][:10]
        want |= {(q, rank): i for rank, i in enumerate(near, 1)}
    assert got == want


def test_a_key_of_many_vectors_is_compared_in_parts():
    cuts = [5, 9, 9, 9, 9, 12]
    assert neighbours.range_parts(cuts, 7 * neighbours.RANGE_ROWS) == [1, 1, 4, 4, 4, 4, 1]
    assert neighbours.range_parts([], 8) == [1]


def test_digests_are_of_the_decoded_text(docs, tokenizer_dir):
    rows = bpe.encode_digests(docs, os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")).collect()
    assert {r.doc_id: r.decoded_sha256 for r in rows} == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(TEXTS)}
