"""Classifiers are evaluated on held-out rows: area under the ROC curve on sf0.1."""

import os
import tempfile

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from bankmart.plans import cleansing, fraud, models
from bankmart.sources.catalog import Sources

from conftest import data_root


def auc(scored, labels, score_col, key):
    j = scored.join(labels, key)
    assert j.where(F.col(score_col).between(0, 1)).count() == j.count()
    return j.where("y = 1").count(), BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol="y").evaluate(j)


def test_fraud_classifier_ranks_held_out_frauds(spark):
    src = Sources(spark, os.path.join(data_root(), "sf0.1"))
    scored = models.fraud_classifier(src.txn_feed, src.fraud_flags, src.deposit_accounts, src.service_channels, tempfile.mkdtemp() + "/m")
    labels = fraud.fraud_label_attach(src.txn_feed, src.fraud_flags).select("transaction_id", F.col("is_fraud").cast("double").alias("y"))
    positives, score = auc(scored, labels, "fraud_probability", "transaction_id")
    assert positives >= 50 and score >= 0.65


def test_churn_classifier_ranks_held_out_leavers(spark):
    src = Sources(spark, os.path.join(data_root(), "sf0.1"))
    scored = models.churn_classifier(src.churn_records, tempfile.mkdtemp() + "/m")
    clean = cleansing.churn_clean(cleansing.churn_staging(src.churn_records))
    labels = clean.select("customer_id", F.col("exited").cast("double").alias("y"))
    positives, score = auc(scored, labels, "churn_probability", "customer_id")
    assert positives >= 50 and score >= 0.72


def test_branch_forecast_beats_repeating_the_last_week(spark):
    import os
    from datetime import date, timedelta

    from bankmart.plans.models import branch_days, branch_demand_forecast_job
    from bankmart.sources.catalog import Sources

    from conftest import data_root

    source = os.path.join(data_root(), "sf0.1")
    rows = branch_demand_forecast_job(spark, source).collect()
    s = Sources(spark, source)
    week = branch_days(s.txn_feed, s.branch_offices, date(2025, 9, 24), date(2025, 9, 30)).collect()
    last = {(r["branch_id"], r["full_date"].weekday()): r["actual_count"] for r in week}
    assert len(rows) == 92 * len({b for b, _ in last})
    assert min(r["full_date"] for r in rows) - timedelta(days=1) == date(2025, 9, 30)
    assert all(r["forecast_count"] >= 0 for r in rows)
    error = sum((r["forecast_count"] - r["actual_count"]) ** 2 for r in rows)
    repeated = sum((last[r["branch_id"], r["full_date"].weekday()] - r["actual_count"]) ** 2 for r in rows)
    assert error <= 0.75 * repeated


def test_training_rows_are_stored_in_partitions_of_bounded_size(spark):
    rows = spark.range(0, 50_000, 1, 2).withColumn("x", F.col("id") % 7)
    stored = models.stored_evenly(rows, most=10_000)
    sizes = [r["n"] for r in stored.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("n")).collect()]
    assert max(sizes) <= 10_000 and stored.agg(F.sum("id"), F.count("x")).first() == (50_000 * 49_999 // 2, 50_000)
    assert models.stored_evenly(rows.limit(0)).count() == 0
