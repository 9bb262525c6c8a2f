"""Reports on the loaded star equal those on the feed, also after a second load."""

from pyspark.sql import functions as F

from bankmart.plans import reports, trends
from bankmart.plans.report_pack import warehouse_report_pack_job

from oracle import canon

# each report's job on the feed, its keys, count and measure
REPORTS = {
    "daily_trend": (trends.daily_trend_job, ["full_date"], "txn_count", "total_value"),
    "monthly_trend": (trends.monthly_trend_job, ["year", "month_name"], "txn_count", "total_value"),
    "yearly_trend": (trends.yearly_trend_job, ["year"], "txn_count", "total_value"),
    "top_customers": (reports.top_customers_job, ["customer_id"], "txn_count", "total_value"),
    "segment_summary": (reports.segment_summary_job, ["segment"], "txn_count", "total_value"),
    "top_branch_per_region": (reports.top_branch_per_region_job, ["region", "branch_name"], "txn_count", "total_value"),
    "channel_usage": (reports.channel_usage_job, ["year", "quarter", "channel_name"], "txn_count", "total_value"),
    "product_performance": (reports.product_performance_job, ["account_type", "product_name"], "txn_count", "avg_balance"),
    "repeated_failures": (reports.repeated_failures_job, ["customer_id"], "failed_count", "failed_value"),
    "velocity_alerts": (reports.velocity_alerts_job, ["full_date", "customer_id"], "txn_count", "total_value"),
}


def test_reports_from_the_star_equal_those_from_the_feed(spark, sf_dir):
    first = canon(tuple(r) for r in warehouse_report_pack_job(spark, sf_dir).collect())
    again = canon(tuple(r) for r in warehouse_report_pack_job(spark, sf_dir).collect())
    assert first == again
    want = []
    for name, (job, keys, count, measure) in REPORTS.items():
        rows = job(spark, sf_dir).select(F.lit(name), *[F.col(k).cast("string") for k in keys], *[F.lit(None)] * (3 - len(keys)), count, measure)
        want += [tuple(r) for r in rows.collect()]
    assert first == canon(want)
