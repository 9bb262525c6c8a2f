"""Clusters of customers with shared contacts."""

from pyspark.sql import functions as F

from bankmart.plans.cleansing import duplicate_customer_candidates, shared_contact_clusters
from bankmart.sources.catalog import Sources


def test_clusters_join_every_candidate_pair_and_nothing_else(spark, sf_dir):
    holders = Sources(spark, sf_dir).account_holders
    root = {r[0]: r[0] for r in holders.where("customer_id is not null").select("customer_id").distinct().collect()}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b, _ in duplicate_customer_candidates(holders).collect():
        low, high = sorted((find(a), find(b)))
        root[high] = low
    got = shared_contact_clusters(holders)
    rows = {r["customer_id"]: (r["cluster_id"], r["cluster_size"]) for r in got.collect()}
    want = {c: find(c) for c in root}
    sizes = {}
    for c in want.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert rows == {c: (k, sizes[k]) for c, k in want.items()}


def test_chain_over_email_and_phone(spark, sf_dir):
    holders = Sources(spark, sf_dir).account_holders
    # contacts made up for the test
    people = [(1, "A@x.id ", None), (2, "a@x.id", "+62 812-3456"), (3, None, "0812 3456"), (4, " ", "123"), (5, "", "123"), (6, None, None)]
    made = spark.createDataFrame(people, "customer_id bigint, email string, phone string")
    rest = [F.lit(None).cast(f.dataType).alias(f.name) for f in holders.schema if f.name not in made.columns]
    got = {tuple(r) for r in shared_contact_clusters(made.select("*", *rest).select(*holders.columns)).collect()}
    assert got == {(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1)}
