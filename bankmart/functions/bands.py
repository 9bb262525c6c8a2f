"""Banding rules for customer and churn attributes.

The first matching rule gives the label.  No rule tests for NULL, so a NULL
input falls through to the last band.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def band(col: Column, rules: list[tuple[Column, str]], otherwise: str) -> Column:
    """Chain ``when`` rules in order; ``otherwise`` catches the rest, NULL included."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise) if expr is not None else F.lit(otherwise)


def age_group(age: Column) -> Column:
    """Under 30 Young; 30-45 Middle; 46-60 Senior; otherwise Elder."""
    return band(age, [(age < 30, "Young"), (age.between(30, 45), "Middle"), (age.between(46, 60), "Senior")], "Elder")


def balance_segment(balance: Column) -> Column:
    """0 Zero; under 50,000 Low; under 100,000 Medium; under 150,000 High; otherwise Very High."""
    return band(
        balance,
        [
            (balance == 0, "Zero"),
            (balance < Decimal(50000), "Low"),
            (balance < Decimal(100000), "Medium"),
            (balance < Decimal(150000), "High"),
        ],
        "Very High",
    )


def credit_score_segment(score: Column) -> Column:
    """Under 580 Poor; under 670 Fair; under 740 Good; under 800 Very Good; otherwise Exceptional."""
    return band(
        score,
        [(score < 580, "Poor"), (score < 670, "Fair"), (score < 740, "Good"), (score < 800, "Very Good")],
        "Exceptional",
    )


def salary_segment(salary: Column) -> Column:
    """Under 5M Low; under 15M Lower Middle; under 30M Middle; under 50M Upper Middle; otherwise High."""
    return band(
        salary,
        [
            (salary < Decimal(5_000_000), "Low"),
            (salary < Decimal(15_000_000), "Lower Middle"),
            (salary < Decimal(30_000_000), "Middle"),
            (salary < Decimal(50_000_000), "Upper Middle"),
        ],
        "High",
    )


def text_flag(col: Column) -> Column:
    """True only when the lower-cased text is exactly ``true``; anything else, NULL included, is false."""
    return F.lower(col).eqNullSafe("true")


def int_flag(col: Column) -> Column:
    """Non-zero is true, zero false, NULL stays NULL."""
    return col != 0
