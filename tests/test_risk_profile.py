"""The customer risk profile agrees with the individual signal reports it combines."""

from bankmart.plans import fraud, reports
from bankmart.sources.catalog import Sources


def test_risk_profile_matches_its_signals(spark, sf_dir):
    s = Sources(spark, sf_dir)
    profile = {r.customer_id: r for r in fraud.customer_risk_profile(s.txn_feed, s.account_holders, s.fraud_flags).collect()}
    failures = {r.customer_id: r.failed_count for r in reports.repeated_failures(s.txn_feed, s.account_holders).collect()}
    for cid, n in failures.items():
        assert profile[cid].failed_count == n
    days = reports.velocity_alerts(s.txn_feed, s.account_holders).groupBy("customer_id").count().collect()
    for r in days:
        assert profile[r.customer_id].velocity_days == r["count"]
    labels = fraud.fraud_label_attach(s.txn_feed, s.fraud_flags).where("is_fraud").count()
    assert sum(p.fraud_count for p in profile.values()) <= labels
    assert all(p.signal_count >= 1 for p in profile.values())
    assert all(
        p.signal_count
        == (p.failed_count > 5) + (p.velocity_days > 0) + (p.rolling_breaches > 0) + (p.outlier_count > 0) + (p.fraud_count > 0)
        for p in profile.values()
    )
