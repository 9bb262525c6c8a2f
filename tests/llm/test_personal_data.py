"""Personal data and telling words against plain Python versions. All names, addresses and numbers are made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from bankmart.llm import personal_data as P

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    twice = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(x - 9 if x > 9 else x for x in twice) % 10 == 0


def passes(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(x) <= 255 for x in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def test_fixed_patterns_match_plain_python(spark):
    pick = random.Random(3)
    parts = ["4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "+", "@", ".", "jo@a.example", "a.b", "10.0.0.1", "256.1.1.1", "7", "00", " ", "-", "(", "é", "🙂", "x", "\n", "%", "_"]
    texts = [None, "", *("".join(pick.choices(parts, k=pick.randint(1, 25))) for _ in range(600))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(P.KINDS[s.rank], s.start, s.end) for s in r.spans if s.rank < len(PLAIN)] for r in P.find_personal_data(docs).collect()}
    for i, text in enumerate(texts):
        want = [(m.start(), k, m.end()) for k, (kind, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text or "") if passes(kind, m[0])]
        assert got[i] == [(P.KINDS[k], a, b) for a, k, b in sorted(want)], text


def context(text, start, end):
    """Five words before and five after."""
    return text[:start].lower().split()[::-1][: P.NEAR] + text[end:].lower().split()[: P.NEAR]


def test_words_that_give_a_firm_away_match_plain_python(spark):
    pick = random.Random(4)
    filler = ["".join(pick.choices("bcdfgklmnprst", k=5)) for _ in range(3000)]
    staff = {"alpha.example": ["quorbex", "vintrel"], "beta.example": ["dommick"], "gamma.example": []}
    texts = []
    for k in range(90):
        firm = list(staff)[k % 3]
        near = pick.choice(staff[firm]) if staff[firm] else pick.choice(filler)
        # every address is used once, so only its domain recurs
        texts.append(" ".join([*pick.choices(filler, k=12), near, "wrote", f"user{k}@{firm}", *pick.choices(filler, k=12)]))
    texts += [" ".join([*pick.choices(filler, k=9), word, *pick.choices(filler, k=9)]) for word in ["wrote"] * 90 + ["dommick"] * 14]
    found, counts = [], Counter(w for t in texts for w in t.lower().split())
    for i, text in enumerate(texts):
        found += [(i, m[0].split("@")[1], context(text, *m.span())) for m in re.finditer(PLAIN["email"], text)]
    together, others = Counter(), defaultdict(list)
    for _, firm, near in found:
        for w in set(near):
            together[firm, w] += 1
            others[firm, w] += [x for x in near if x != w]
    held, total = Counter(firm for _, firm, _ in found), sum(counts.values())
    telling = {}
    for (firm, w), n in together.items():
        value = math.log2(n * total / (counts[w] * held[firm])) / math.log2(total / held[firm])
        if n >= P.LEAST_CONTEXTS and len(set(others[firm, w])) >= 0.5 * len(others[firm, w]) and value >= P.GENERALISE:
            telling[firm, w] = "removed" if value >= P.REMOVE else "generalised"
    assert telling["alpha.example", "quorbex"] == "removed" and telling["beta.example", "dommick"] == "generalised"
    assert not any(w == "wrote" for _, w in telling)
    want = {(i, telling[firm, w], w) for i, firm, near in found for w in near if (firm, w) in telling}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, P.KINDS[s.rank], r.text[s.start : s.end]) for r in P.find_personal_data(docs).collect() for s in r.spans if s.rank >= len(PLAIN)}
    assert got == want


@pytest.mark.parametrize("text", ["", "jo@a.example"])
def test_empty_table_and_rows_without_words(spark, text):
    docs = spark.createDataFrame([(None, text)], "doc_id long, text string")
    assert len(P.find_personal_data(docs).first().spans) == (1 if text else 0)
    assert P.mask_personal_data(docs.limit(0)).collect() == []
