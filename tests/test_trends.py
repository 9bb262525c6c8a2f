from bankmart.plans import trends
from bankmart.sources.catalog import Sources

from oracle import assert_same, sql_text


def test_monthly_trend_matches_sql(spark, sf_dir):
    df = trends.monthly_trend(Sources(spark, sf_dir).txn_feed)
    assert df.columns == ["year", "month_name", "txn_count", "total_value", "previous_value", "growth_pct"]
    assert [t for _, t in df.dtypes] == ["int", "string", "bigint", "decimal(38,2)", "decimal(38,2)", "decimal(38,2)"]
    assert_same(df, sf_dir, sql_text("monthly_trend"))
