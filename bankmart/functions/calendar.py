"""Calendar parts with ISO weeks and Indonesian names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Indonesian month names, January to December.
MONTH_NAMES = ["Januari", "Februari", "Maret", "April", "Mei", "Juni", "Juli", "Agustus", "September", "Oktober", "November", "Desember"]
# Indonesian day names, Monday to Sunday.
DAY_NAMES = ["Senin", "Selasa", "Rabu", "Kamis", "Jumat", "Sabtu", "Minggu"]


def date_key(d: Column) -> Column:
    """The date as the integer yyyyMMdd."""
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def iso_weekday(d: Column) -> Column:
    """Monday = 1 ... Sunday = 7."""
    return F.weekday(d) + 1


def iso_year(d: Column) -> Column:
    """The ISO-8601 week-based year (2023-01-01 belongs to 2022)."""
    return F.extract(F.lit("YEAROFWEEK"), d).cast("int")


def iso_week(d: Column) -> Column:
    return F.weekofyear(d)


def month_name(month: Column, names: list[str] = MONTH_NAMES) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), month)


def day_name(weekday: Column, names: list[str] = DAY_NAMES) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), weekday)


def year_month_text(d: Column) -> Column:
    """'yyyy-MM' of a date."""
    return F.date_format(d, "yyyy-MM")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``timestamp_ntz``, independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), ts)
