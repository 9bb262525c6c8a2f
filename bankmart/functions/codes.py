"""House formats of business codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def business_code(prefix: str, id_col: Column, width: int) -> Column:
    """``prefix`` followed by the id zero-padded to at least ``width`` digits (never truncated)."""
    return F.format_string(f"{prefix}%0{width}d", id_col)


def transaction_code(id_col: Column) -> Column:
    return business_code("TRX", id_col, 10)


def customer_code(id_col: Column) -> Column:
    return business_code("CST", id_col, 6)


def account_no(id_col: Column) -> Column:
    return business_code("000", id_col, 8)
