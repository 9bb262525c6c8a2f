"""Incoming money is followed as in a plain queue of inflows."""

import random
from collections import defaultdict, deque
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from bankmart.plans import money_trace


def by_queue(rows):
    """Every outflow takes from the oldest inflows that have some left."""
    out, waiting = {}, defaultdict(deque)
    for account, at, i, kind, amount in sorted((a, t, i, k, m) for i, a, t, k, m in rows):
        if kind == "CREDIT":
            out[i] = [account, at, amount, Decimal(0), Decimal(0), None]
            waiting[account].append(i)
            continue
        while amount and waiting[account]:
            first = out[waiting[account][0]]
            part = min(amount, first[2] - first[3])
            amount -= part
            first[3] += part
            first[4] += part if at <= first[1] + timedelta(hours=24) else 0
            if first[3] == first[2]:
                first[5] = at
                waiting[account].popleft()
    return {i: tuple(v) for i, v in out.items()}


@pytest.mark.parametrize("block", [7, 50_000])
def test_trace_equals_a_queue(spark, monkeypatch, block):
    monkeypatch.setattr(money_trace, "BLOCK_ROWS", block)
    pick = random.Random(8)
    start = datetime(2025, 1, 30)
    # account 1 holds most rows; 4 only sends and 5 only receives; times and amounts repeat
    accounts = [1] * 300 + [2] * 40 + [3] * 20 + [4] * 5 + [5] * 5
    rows = []
    for i, account in enumerate(accounts):
        kind = {4: "DEBIT", 5: "CREDIT"}.get(account) or pick.choice(["CREDIT", "CREDIT", "DEBIT", "PEMBAYARAN"])
        rows.append((i, account, start + timedelta(hours=12 * pick.randint(0, 60)), kind, Decimal(pick.choice([1, 2, 2, 5, 40])) / 4))
    odd = [(900, 1, None, "CREDIT", Decimal(5)), (901, 1, start, None, Decimal(5)), (902, 1, start, "DEBIT", Decimal(0)), (903, 1, start, "CREDIT", None), (904, None, start, "CREDIT", Decimal(5))]
    schema = "transaction_id long, account_id long, transaction_at timestamp_ntz, transaction_type string, amount decimal(15,2), status string, landed_at timestamp_ntz"
    feed = spark.createDataFrame([(*r, "SUCCESS", start) for r in rows + odd], schema)
    got = {r[0]: tuple(r)[1:] for r in money_trace.incoming_money_trace(feed).collect()}
    assert got == by_queue(rows)
    assert money_trace.incoming_money_trace(feed.limit(0)).collect() == []
