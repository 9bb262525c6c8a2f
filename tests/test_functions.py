"""Edge cases of the column functions."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from bankmart.functions.bands import age_group, balance_segment, credit_score_segment, int_flag, salary_segment, text_flag
from bankmart.functions.money import exact_mean, exact_ratio, growth_pct
from bankmart.plans.cleansing import age_years
from bankmart.plans.warehouse import build_calendar


def col_values(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_bands_and_nulls(spark):
    assert col_values(spark, [29, 30, 45, 46, 60, 61, None], "int", age_group) == ["Young", "Middle", "Middle", "Senior", "Senior", "Elder", "Elder"]
    bal = [Decimal(v) if v is not None else None for v in ["-1", "0", "49999.99", "50000", "100000", "150000", None]]
    assert col_values(spark, bal, "decimal(18,2)", balance_segment) == ["Low", "Zero", "Low", "Medium", "High", "Very High", "Very High"]
    assert col_values(spark, [579, 580, 670, 740, 800, None], "int", credit_score_segment) == [
        "Poor", "Fair", "Good", "Very Good", "Exceptional", "Exceptional"]
    sal = [Decimal(v) if v is not None else None for v in ["4999999", "5000000", "15000000", "30000000", "50000000", None]]
    assert col_values(spark, sal, "decimal(18,2)", salary_segment) == ["Low", "Lower Middle", "Middle", "Upper Middle", "High", "High"]


def test_flags(spark):
    assert col_values(spark, ["TRUE", "t", "1", " true", None], "string", text_flag) == [True, False, False, False, False]
    assert col_values(spark, [0, 2, -1, None], "int", int_flag) == [False, True, True, None]


def test_exact_mean_does_not_round_twice(spark):
    rows = [(Decimal("0.01"),)] * 10000 + [(Decimal("0.00"),)] * 10001
    df = spark.createDataFrame(rows, "v decimal(15,2)")
    got = df.agg(exact_mean(F.sum("v"), F.count("v")).alias("m")).first().m
    assert got == Decimal("0.00")


def test_growth_and_ratio_signs(spark):
    df = spark.createDataFrame(
        [(Decimal("100"), None), (Decimal("0"), Decimal("100")), (Decimal("50"), Decimal("0")), (Decimal("75"), Decimal("50"))],
        "cur decimal(38,2), prev decimal(38,2)",
    )
    assert [r[0] for r in df.select(growth_pct(F.col("cur"), F.col("prev"))).collect()] == [None, Decimal("-100.00"), None, Decimal("50.00")]
    r = spark.createDataFrame([(-1, 8), (1, -8), (5, 1000), (-5, 1000)], "n long, d long").select(exact_ratio(F.col("n"), F.col("d"), 2)).collect()
    assert [x[0] for x in r] == [Decimal("-0.13"), Decimal("-0.13"), Decimal("0.01"), Decimal("-0.01")]


def test_age_on_leap_day_birthday(spark):
    df = spark.createDataFrame([(date(2000, 2, 29),)], "b date")
    assert df.select(age_years(F.col("b"), date(2023, 2, 28))).first()[0] == 22
    assert df.select(age_years(F.col("b"), date(2023, 3, 1))).first()[0] == 23


def test_calendar(spark):
    hol = spark.createDataFrame([(date(2023, 1, 1), "Tahun Baru"), (date(2023, 1, 1), "again"), (date(2030, 1, 1), "later")], "holiday_date date, holiday_name string")
    cal = build_calendar(spark, date(2023, 1, 1), date(2025, 12, 31), hol).orderBy("full_date").collect()
    assert len(cal) == 1096
    first = cal[0]
    assert (first.date_key, first.week_of_year, first.day_of_week, first.day_name, first.is_weekend, first.is_holiday) == (20230101, 52, 7, "Minggu", True, True)
    assert cal[1].day_name == "Senin" and cal[1].is_holiday is False
