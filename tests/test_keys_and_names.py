"""Surrogate keys at a size where sampling shows, shared channel names, time zones, and many categories."""

from __future__ import annotations

import os
from datetime import date, datetime
from decimal import Decimal

import pytest
from conftest import data_root
from pyspark.sql import functions as F
from bankmart.operators.upsert import LoadCheckError
from bankmart.plans import activity, models, reports, warehouse


def assert_unique(table, key):
    rows, keys, missing = table.agg(F.count(F.lit(1)), F.countDistinct(key), F.count_if(F.col(key).isNull())).first()
    assert rows > 9000 and rows == keys and missing == 0


def test_surrogate_keys_are_unique(spark):
    folder = os.path.join(data_root(), "sf0.1")
    assert_unique(warehouse.load_dim_customers_job(spark, folder), "customer_key")
    assert_unique(warehouse.load_dim_accounts_job(spark, folder), "account_key")
    assert_unique(warehouse.load_fact_transactions_job(spark, folder), "transaction_key")


def test_channels_of_one_name_count_together(spark):
    channels = spark.createDataFrame([(1, "App", True), (2, "App", False)], "channel_id int, channel_name string, is_digital boolean")
    channels = channels.withColumns({c: F.lit("x") for c in ("channel_code", "channel_category", "description")})
    day, at = date(2024, 1, 5), datetime(2024, 1, 6)
    feed = spark.createDataFrame(
        [(k, 1 + k % 2, day, Decimal(10), "SUCCESS", at) for k in range(6)],
        "transaction_id long, channel_id int, transaction_date date, amount decimal(15,2), status string, landed_at timestamp_ntz",
    )
    assert [(r.channel_name, r.is_digital, r.txn_count, int(r.total_value)) for r in reports.channel_usage(feed, channels).collect()] == [("App", True, 6, 60)]
    assert [(r.channel_name, r.txn_count) for r in activity.failure_rate_by_channel(feed, channels).collect()] == [("App", 6)]


def test_calendar_with_a_repeated_day_is_refused(spark):
    days = warehouse.build_calendar(spark, date(2024, 1, 1), date(2024, 1, 3))
    with pytest.raises(LoadCheckError):
        warehouse.load_dim_date(None, days.unionByName(days))


def test_classifier_takes_200_categories(spark):
    rows = spark.range(2000).select("id", (F.col("id") % 200).cast("string").alias("place"), F.rand(1).alias("x"), (F.col("id") % 200 < 60).alias("label"))
    scored = models.train_and_score(rows, "id", "label", ["place"], ["x"], models.holdout_fold(F.col("id") % 7, 7), None, "p")
    means = {r.leaves: r.p for r in scored.groupBy((F.col("id") % 200 < 60).alias("leaves")).agg(F.avg("p").alias("p")).collect()}
    assert means[True] > 0.8 > 0.2 > means[False]
