"""The column profile: right counts for every type, and no text where a few bytes tell values apart."""

from datetime import date, datetime
from decimal import Decimal

from bankmart.plans.quality import profile


def test_profile_counts_every_type(spark):
    schema = "n int, big bigint, money decimal(15,2), wide decimal(30,2), day date, at timestamp_ntz, flag boolean, x double, text string"
    one = (1, 5, Decimal("1.50"), Decimal("2.00"), date(2024, 1, 1), datetime(2024, 1, 1, 5), True, 0.5, "a")
    two = (2, 5, Decimal("1.51"), Decimal("2.00"), date(2024, 1, 2), datetime(2024, 1, 1, 5, 0, 0, 1), False, 0.5, " ")
    rows = spark.createDataFrame([one, one, two, (None,) * 9, (3, None, None, None, None, None, None, None, "A")], schema)
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in profile({"t": rows, "none": rows.limit(0)}).collect()}
    distinct = {"n": 3, "big": 1, "money": 2, "wide": 1, "day": 2, "at": 2, "flag": 2, "x": 1, "text": 3}
    few = {"n": 1, "text": 1}
    assert got == {("t", c): (5, few.get(c, 2), k, int(c == "text")) for c, k in distinct.items()} | {("none", c): (0, 0, 0, 0) for c in distinct}


def test_profile_shuffles_numbers_and_dates_without_text(spark):
    rows = spark.range(10).selectExpr("id", "cast(id as decimal(15,2)) as money", "date'2024-01-01' as day", "timestamp_ntz'2024-01-01 05:00:00' as at")
    plan = profile({"t": rows})._jdf.queryExecution().optimizedPlan().toString()
    assert "as string" not in plan
