"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal
from importlib import resources

import duckdb

TABLES = (
    "txn_feed",
    "account_holders",
    "deposit_accounts",
    "branch_offices",
    "service_channels",
    "public_holidays",
    "fraud_flags",
    "churn_records",
    "txn_raw_feed",
)


def sql_text(name: str) -> str:
    return resources.files("bankmart.plans").joinpath(f"{name}.sql").read_text()


def duck_rows(source_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def canon(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, source_dir: str, sql: str) -> None:
    got = canon(tuple(r) for r in spark_df.collect())
    want = canon(duck_rows(source_dir, sql))
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from DuckDB"
    for g, w in zip(got, want):
        assert g == w, f"Spark {g} != DuckDB {w}"
