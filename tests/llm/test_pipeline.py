"""All stages over rows without ids, with repeated ids and rows, and over an empty table.

The insult and all texts are made up for the test.
"""

import sys
import tempfile
from pathlib import Path

import numpy as np
import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))
import corpus_pipeline
from bankmart.llm import near_duplicates

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark):
    rng = np.random.default_rng(8)
    words = ["".join(rng.choice(list("abcdefghij"), 5)) for _ in range(3000)]
    text = lambda: " ".join(rng.choice(words, 40))
    clean = [(k, text()) for k in range(300)]
    toxic = [(1000 + k, f"{text()} zzgrokzz {text()}") for k in range(60)]
    odd = [(None, text()), (None, text()), (5, text()), clean[7], clean[7], (2000, clean[8][1]), (9, toxic[0][1]), (None, None), (3000, ""), (3001, "two words")]
    rows = [(i, t, "en", None, len(t or "")) for i, t in clean + toxic + odd]
    out = tempfile.mkdtemp(prefix="corpus-")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{out}/documents.parquet")
    labels = [(i, 1, 0) for i, _ in clean] + [(i, 1, 1) for i, _ in toxic]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    return out, clean, odd


def stages(spark, folder, docs):
    for name, stage in corpus_pipeline.STAGES:
        path = tempfile.mkdtemp(prefix="stage-") + "/docs"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        yield name, docs


def test_rows_are_judged_one_by_one(spark, folder):
    folder, clean, odd = folder
    results = dict(stages(spark, folder, spark.read.parquet(f"{folder}/documents.parquet")))
    rows = lambda name: sorted(((r.doc_id, r.text) for r in results[name].collect()), key=repr)
    harmless = [r for r in odd if "zzgrokzz" not in (r[1] or "")]
    assert rows("toxicity") == sorted(clean + harmless, key=repr)
    good = rows("quality rules")
    assert set(good) <= set(clean + odd[:6]) and len(good) > 0.9 * len(clean) and sum(i is None for i, _ in good) >= 1
    once = rows("near duplicates")
    assert len(once) == len({t for _, t in good}) == len({t for _, t in once})
    assert results["near duplicates"].columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
    assert results["packing"].select("doc_id").distinct().count() == len({i for i, _ in once})


def test_an_empty_table_gives_an_empty_result(spark, folder):
    docs = spark.read.parquet(f"{folder[0]}/documents.parquet").where("false")
    path = tempfile.mkdtemp(prefix="none-") + "/docs"
    docs.write.parquet(path)
    for _, result in stages(spark, folder[0], spark.read.parquet(path)):
        assert result.count() == 0


def test_numbering_rows_starts_no_python_worker(spark, folder):
    numbered = corpus_pipeline._numbered(spark, spark.read.parquet(f"{folder[0]}/documents.parquet"))
    assert "ExistingRDD" not in numbered._jdf.queryExecution().executedPlan().toString()
    assert numbered.select("doc_id").distinct().count() == numbered.count() == 370


def test_components_are_found_without_a_second_python_step_in_the_task(spark, monkeypatch):
    """Copies with one changed word in a group that is split, so that every kind of link is looked for."""
    rng = np.random.default_rng(3)
    common = [f"w{k}" for k in range(60)]
    rows = [(k, " ".join([*common, *(f"{k % 4}x{j}" for j in range(8)), f"own{rng.integers(1 << 40)}"])) for k in range(60)]
    plans, components = [], near_duplicates.connected_components

    def seen(edges):
        plans.append(edges._jdf.queryExecution().executedPlan().toString())
        return components(edges)

    monkeypatch.setattr(near_duplicates, "connected_components", seen)
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 10)
    near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).count()
    assert len(plans) >= 3 and not any("MapInArrow" in p for p in plans)
