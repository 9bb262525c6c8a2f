"""Transaction growth reports: daily, weekly (ISO), monthly and yearly.

Each counts and sums the successful current transactions per period and
compares a period with the nearest earlier period that has data.  The lag runs
over one row per period, never over transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankmart.functions.calendar import iso_week, iso_year, month_name
from bankmart.functions.money import as_money, growth_pct
from bankmart.plans import entities as E
from bankmart.plans.entities import successful
from bankmart.sources.catalog import Sources
from bankmart.sources.store import checkpointed


def _dated_success(feed: DataFrame) -> DataFrame:
    return successful(feed, ["transaction_date", "amount"], dated=True)


def period_totals(txn: DataFrame, periods: list) -> DataFrame:
    return txn.groupBy(*periods).agg(F.count(F.lit(1)).alias("txn_count"), as_money(F.sum("amount")).alias("total_value"))


def with_growth(totals: DataFrame, order: list[str]) -> DataFrame:
    """Add previous_value (lag over periods with data) and growth_pct."""
    w = Window.orderBy(*order)
    return totals.withColumn("previous_value", F.lag("total_value").over(w)).withColumn(
        "growth_pct", growth_pct(F.col("total_value"), F.col("previous_value"))
    )


def daily_trend(feed: DataFrame) -> DataFrame:
    t = period_totals(_dated_success(feed), [F.col("transaction_date").alias("full_date")])
    return with_growth(t, ["full_date"]).orderBy("full_date")


def monthly_trend(feed: DataFrame) -> DataFrame:
    d = F.col("transaction_date")
    t = period_totals(_dated_success(feed), [F.year(d).alias("year"), F.month(d).alias("month")])
    g = with_growth(t, ["year", "month"]).orderBy("year", "month")
    return g.select("year", month_name(F.col("month")).alias("month_name"), "txn_count", "total_value", "previous_value", "growth_pct")


def yearly_trend(feed: DataFrame) -> DataFrame:
    t = period_totals(_dated_success(feed), [F.year("transaction_date").alias("year")])
    return with_growth(t, ["year"]).orderBy("year")


def weekly_trend(feed: DataFrame) -> DataFrame:
    d = F.col("transaction_date")
    t = period_totals(_dated_success(feed), [iso_year(d).alias("iso_year"), iso_week(d).alias("week_of_year")])
    return with_growth(t, ["iso_year", "week_of_year"]).orderBy("iso_year", "week_of_year")


def daily_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``daily_trend`` on the source tables under ``source_dir``."""
    return daily_trend(Sources(spark, source_dir).txn_feed)


def monthly_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``monthly_trend`` on the source tables under ``source_dir``."""
    return monthly_trend(Sources(spark, source_dir).txn_feed)


def yearly_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``yearly_trend`` on the source tables under ``source_dir``."""
    return yearly_trend(Sources(spark, source_dir).txn_feed)


def weekly_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``weekly_trend`` on the source tables under ``source_dir``."""
    return weekly_trend(Sources(spark, source_dir).txn_feed)


def report_csv_export_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the monthly growth report as a CSV folder and return it read back as text."""
    from bankmart.sources.csv import export_csv, read_exported_csv
    from bankmart.sources.store import workspace

    report = monthly_trend(Sources(spark, source_dir).txn_feed)
    text = report.select(*[F.col(c).cast("string").alias(c) for c in report.columns])
    path = export_csv(spark, text, workspace(spark, "exports"), "monthly_trend")
    return read_exported_csv(spark, path, report.columns)


def report_totals_reconciliation(feed: DataFrame, holders: DataFrame, service_channels: DataFrame) -> DataFrame:
    """Totals of the trend, segment and channel reports next to the successful transactions they cover.

    The current versions are computed once and checkpointed, so every report
    below starts from the same materialized input instead of re-deduplicating.
    """
    from datetime import date

    from bankmart.plans import reports

    cols = ["customer_id", "channel_id", "transaction_date", "amount", "status"]
    current = checkpointed(E.current_transactions(feed, cols).drop("landed_at"))
    ok = current.where(E.is_success())

    def total(df: DataFrame, name: str, count_col: str = "txn_count", value_col: str = "total_value", rows: bool = False) -> DataFrame:
        n = F.count(F.lit(1)) if rows else F.sum(count_col)
        return df.agg(n.cast("long").alias("txn_count"), as_money(F.sum(value_col)).alias("total_value")).select(F.lit(name).alias("report_name"), "*")

    d = F.col("transaction_date")
    parts = [
        total(ok, "successful", value_col="amount", rows=True),
        total(ok.where(d.between(date(2023, 1, 1), date(2025, 12, 31))), "dated", value_col="amount", rows=True),
        total(daily_trend(current), "daily"),
        total(monthly_trend(current), "monthly"),
        total(weekly_trend(current), "weekly"),
        total(yearly_trend(current), "yearly"),
        total(reports.segment_summary(current, holders), "segment"),
        total(reports.channel_usage(current, service_channels), "channel"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_totals_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``report_totals_reconciliation`` on the source tables under ``source_dir``."""
    s = Sources(spark, source_dir)
    return report_totals_reconciliation(s.txn_feed, s.account_holders, s.service_channels)
