"""Profiles of monthly loads against exact counts; a later load is added without the earlier ones."""

import bisect

from pyspark.sql import functions as F

from bankmart.plans import load_profiles
from bankmart.sources.catalog import Sources
from bankmart.sources.store import TableStore, new_version_id, workspace


def test_profiles_are_near_exact_counts(spark, sf_dir):
    feed = Sources(spark, sf_dir).txn_feed
    store = TableStore(spark, f"{workspace(spark, 'profiles-test')}/{new_version_id()}")
    load_profiles.add_profiles(store, feed.where("landed_at < '2024-11-01'"))
    first = store.locations("load_profiles/")
    load_profiles.add_profiles(store, feed.where("landed_at >= '2024-11-01'"))
    load_profiles.add_profiles(store, feed)
    assert first.items() <= store.locations("load_profiles/").items()
    got = {(r.load_month, r.column_name): r for r in load_profiles.load_drift(load_profiles.read_profiles(store)).collect()}

    near = lambda a, b: abs(a - b) <= 0.05 * b
    loads = {}
    for r in feed.withColumn("load_month", load_profiles.load_month()).collect():
        loads.setdefault(r.load_month, []).append(r)
    columns = [c for c in feed.columns if c != "landed_at"]
    assert got.keys() == {(m, c) for m in loads for c in columns}
    for c in columns:
        so_far, median, distinct = set(), None, None
        for month in sorted(loads):
            values, row = [r[c] for r in loads[month] if r[c] is not None], got[month, c]
            so_far |= set(values)
            assert (row.row_count, row.null_count) == (len(loads[month]), len(loads[month]) - len(values))
            assert near(row.distinct_count, len(set(values))) and near(row.distinct_so_far, len(so_far)) and row.previous_distinct_count == distinct
            distinct = row.distinct_count
            if c not in load_profiles.MEASURES or not values:
                assert row.median_value is None
                continue
            ordered = sorted(map(float, values))
            assert max(bisect.bisect_left(ordered, row.median_value), len(ordered) - bisect.bisect_right(ordered, row.median_value)) <= 0.51 * len(ordered) + 1
            if median is None:
                assert row.below_previous_pct is None
            else:
                assert abs(row.below_previous_pct - 100 * bisect.bisect_right(ordered, median) / len(ordered)) <= 2
            median = row.median_value

    empty = feed.limit(3).withColumn("amount", F.lit(None).cast("decimal(15,2)"))
    only = load_profiles.load_drift(load_profiles.profile_loads(empty)).where("column_name = 'amount'").first()
    assert only.distinct_count == 0 and only.median_value is None
