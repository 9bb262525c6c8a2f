"""Fraud and churn classifiers and the branch demand forecast with Spark ML.

Features are built with DataFrame expressions, training and scoring run as
distributed Spark ML jobs, and the fitted pipeline is saved next to the other
tables so the scores can be reproduced.  Rows are split into training and
held-out folds by a stable rule on the id, so reruns score the same rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import SQLTransformer, StringIndexer, TargetEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankmart.functions.calendar import iso_weekday
from bankmart.plans import entities as E
from bankmart.plans.cleansing import churn_clean, churn_staging
from bankmart.sources.catalog import Sources
from bankmart.sources.store import checkpointed, new_version_id, workspace


#: Every pass of a training reads a partition as a whole in one task, so its rows are bounded.
PARTITION_ROWS = 250_000


def holdout_fold(id_col: Column, folds: int = 5, fold: int = 0) -> Column:
    """True for the rows of the held-out fold (``id mod folds == fold``)."""
    return F.pmod(id_col, F.lit(folds)) == fold


def _pipeline(categorical: list[str], numeric: list[str], label: str) -> Pipeline:
    # one indexer for all categorical columns: a single pass over the features
    indexer = StringIndexer(inputCols=categorical, outputCols=[f"{c}_ix" for c in categorical], handleInvalid="keep")
    # a number for each category, the smoothed share of positives in it, so that any number of categories fits the trees
    encoder = TargetEncoder(
        inputCols=[f"{c}_ix" for c in categorical], outputCols=[f"{c}_rate" for c in categorical],
        labelCol=label, targetType="binary", smoothing=20.0, handleInvalid="keep",
    )
    # the encoder marks its output as categories; a computed column is a plain number to the trees
    plain = SQLTransformer(statement=f"SELECT *, {', '.join(f'{c}_rate + 0D AS {c}_share' for c in categorical)} FROM __THIS__")
    assembler = VectorAssembler(inputCols=[f"{c}_share" for c in categorical] + numeric, outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(labelCol=label, featuresCol="features", maxIter=15, stepSize=0.2, maxDepth=4, seed=7, maxBins=64)
    return Pipeline(stages=[indexer, encoder, plain, assembler, gbt])


def stored_evenly(rows: DataFrame, most: int = PARTITION_ROWS) -> DataFrame:
    """``rows`` materialized; they are dealt anew if a partition holds more than ``most`` of them."""
    stored = checkpointed(rows)
    sizes = stored.groupBy(F.spark_partition_id().alias("_part")).agg(F.count(F.lit(1)).alias("n"))
    total, largest = sizes.agg(F.sum("n"), F.max("n")).first()
    return checkpointed(stored.repartition(-(-total // most) + 1)) if largest and largest > most else stored


def train_and_score(
    rows: DataFrame, id_col: str, label: str, categorical: list[str], numeric: list[str], holdout: Column, model_path: str | None, out: str
) -> DataFrame:
    """Fit on the non-held-out rows, save the model, and return (id, probability) for held-out rows."""
    data = rows.withColumn(label, F.col(label).cast("double"))
    for c in categorical:
        data = data.withColumn(c, F.coalesce(F.col(c).cast("string"), F.lit("<null>")))
    # materialize the features once: each indexer, the trees and the scoring read them again
    data = stored_evenly(data.withColumn("_holdout", holdout))
    model = _pipeline(categorical, numeric, label).fit(data.where(~F.col("_holdout")))
    if model_path:
        model.write().save(model_path)
        model = PipelineModel.load(model_path)
    scored = model.transform(data.where(F.col("_holdout")))
    return scored.select(F.col(id_col), vector_to_array("probability")[1].alias(out))


def fraud_features(feed: DataFrame, flags: DataFrame, deposit_accounts: DataFrame, service_channels: DataFrame) -> DataFrame:
    """Successful current transactions with their label and features from the transaction,
    its account and its channel (never from the labels)."""
    cols = ["account_id", "channel_id", "transaction_at", "transaction_type", "amount", "balance_before", "balance_after"]
    txn = E.successful(feed, cols)
    txn = E.attach_fraud_labels(txn, flags.select("transaction_id", "is_fraud", "fraud_type", "fraud_score"))
    acc = E.accounts(deposit_accounts).select("account_id", "account_type", "currency")
    ch = E.channels(service_channels).select("channel_id", F.col("is_digital").cast("string").alias("digital"))
    j = txn.join(acc, "account_id", "left").join(ch, "channel_id", "left")
    t = F.col("transaction_at")
    return j.select(
        "transaction_id",
        F.col("is_fraud").alias("label"),
        F.coalesce(F.hour(t), F.lit(-1)).cast("double").alias("hour"),
        F.coalesce(iso_weekday(F.to_date(t)), F.lit(0)).cast("double").alias("weekday"),
        F.coalesce(F.col("amount").cast("double"), F.lit(0.0)).alias("amount"),
        F.coalesce(F.log1p(F.col("amount").cast("double")), F.lit(0.0)).alias("log_amount"),
        F.coalesce((F.col("amount") / F.greatest(F.abs(F.col("balance_before")), F.lit(1))).cast("double"), F.lit(0.0)).alias("amount_share"),
        F.col("transaction_type"),
        F.col("channel_id").cast("string").alias("channel"),
        "digital",
        "account_type",
        "currency",
    )


def fraud_classifier(feed, flags, deposit_accounts, service_channels, model_path: str | None = None) -> DataFrame:
    rows = fraud_features(feed, flags, deposit_accounts, service_channels)
    return train_and_score(
        rows, "transaction_id", "label", ["transaction_type", "channel", "digital", "account_type", "currency"],
        ["hour", "weekday", "amount", "log_amount", "amount_share"], holdout_fold(F.col("transaction_id")), model_path, "fraud_probability",
    )


def churn_classifier(churn_records: DataFrame, model_path: str | None = None) -> DataFrame:
    rows = churn_clean(churn_staging(churn_records))
    numeric = ["credit_score", "age", "tenure", "balance", "num_of_products", "estimated_salary", "has_cr_card", "is_active_member"]
    data = rows.select(
        "customer_id",
        F.col("exited").alias("label"),
        "geography",
        "gender",
        *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in numeric],
    )
    return train_and_score(data, "customer_id", "label", ["geography", "gender"], numeric, holdout_fold(F.col("customer_id")), model_path, "churn_probability")


def branch_days(feed: DataFrame, branch_offices: DataFrame, start: date, end: date) -> DataFrame:
    """Successful transactions of every branch on every day from ``start`` to ``end``, 0 where there are none."""
    day = F.explode(F.sequence(F.lit(start), F.lit(end))).alias("full_date")
    counts = E.successful(feed, ["branch_id"], dated=True).groupBy("branch_id", F.col("transaction_date").alias("full_date")).agg(
        F.count(F.lit(1)).alias("actual_count")
    )
    grid = E.branches(branch_offices).select("branch_id", day)
    return grid.join(counts, ["branch_id", "full_date"], "left").fillna(0, ["actual_count"])


def branch_demand_forecast(
    feed: DataFrame, branch_offices: DataFrame, holidays: DataFrame, model_path: str,
    start: date = date(2023, 1, 1), quarter: date = date(2025, 10, 1), end: date = date(2025, 12, 31),
) -> DataFrame:
    """Forecast the daily transactions of each branch from ``quarter`` (its first day) to ``end``.

    A day is described by the branch's mean daily count in the quarter and in the year
    before its own quarter, the latter also by weekday and for holidays.  The model learns
    from the earlier quarters that have a full year before them, each described the same
    way, so nothing after the last training day reaches a forecast.
    """
    days = checkpointed(branch_days(feed, branch_offices, start, end))
    own = F.trunc("full_date", "quarter")
    totals = days.groupBy("branch_id", own.alias("_quarter")).agg(F.sum("actual_count").alias("n"), F.count(F.lit(1)).alias("days"))
    past = Window.partitionBy("branch_id").orderBy("_quarter")
    year = past.rowsBetween(-4, -1)
    levels = totals.select(
        "branch_id", "_quarter",
        (F.lag("n").over(past) / F.lag("days").over(past)).alias("quarter_level"),
        (F.sum("n").over(year) / F.sum("days").over(year)).alias("year_level"),
        F.count("n").over(year).alias("_quarters"),
    ).where("_quarters = 4").drop("_quarters")
    off = holidays.select(F.col("holiday_date").alias("full_date"), F.lit(1.0).alias("_holiday")).distinct()
    rows = days.withColumn("_quarter", own).join(levels, ["branch_id", "_quarter"]).join(off, "full_date", "left")
    level = F.col("year_level")
    described = {f"weekday_{k}": F.when(iso_weekday(F.col("full_date")) == k, level).otherwise(0.0) for k in range(2, 8)}
    described["holiday"] = F.when(F.col("_holiday").isNotNull(), level).otherwise(0.0)
    names = ["quarter_level", "year_level", *described]
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(rows.withColumns(described))
    rows = rows.withColumn("label", F.col("actual_count").cast("double"))
    fitted = LinearRegression(fitIntercept=False, regParam=0.001).fit(rows.where(F.col("full_date") < F.lit(quarter)))
    fitted.write().save(model_path)
    out = LinearRegressionModel.load(model_path).transform(rows.where(F.col("full_date") >= F.lit(quarter)))
    return out.select("branch_id", "full_date", "actual_count", F.greatest("prediction", F.lit(0.0)).alias("forecast_count"))


def branch_demand_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``branch_demand_forecast`` on the source tables under ``source_dir``."""
    s = Sources(spark, source_dir)
    path = f"{workspace(spark, 'models')}/branch_demand/v={new_version_id()}"
    return branch_demand_forecast(s.txn_feed, s.branch_offices, s.public_holidays, path)


def fraud_classifier_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``fraud_classifier`` on the source tables under ``source_dir``."""
    s = Sources(spark, source_dir)
    path = f"{workspace(spark, 'models')}/fraud_classifier/v={new_version_id()}"
    return fraud_classifier(s.txn_feed, s.fraud_flags, s.deposit_accounts, s.service_channels, path)


def churn_classifier_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``churn_classifier`` on the source tables under ``source_dir``."""
    path = f"{workspace(spark, 'models')}/churn_classifier/v={new_version_id()}"
    return churn_classifier(Sources(spark, source_dir).churn_records, path)
