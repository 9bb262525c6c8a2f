"""Monthly statements hold every successful transaction once, in order, and one month can be replaced alone."""

from collections import defaultdict
from decimal import Decimal

import pytest
from conftest import data_root

from bankmart.plans import entities as E
from bankmart.plans import statements
from bankmart.sources.catalog import Sources
from bankmart.sources.store import TableStore, new_version_id, workspace


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_statements_match_a_plain_rebuild(spark, folder):
    s = Sources(spark, f"{data_root()}/{folder}")
    store = TableStore(spark, f"{workspace(spark, 'statements-test')}/{new_version_id()}")
    lines = statements.successful_lines(s.txn_feed)
    made = statements.account_statements(lines, s.deposit_accounts, s.account_holders)
    statements.write_statements(store, made, statements.without_statement(lines, s.deposit_accounts))
    accounts = {r.account_id: r for r in E.accounts(s.deposit_accounts).collect()}
    names = {r.customer_id: r.full_name for r in E.customers(s.account_holders).collect()}
    want, apart = defaultdict(list), set()
    for r in lines.collect():
        if r.transaction_at is None or r.account_id not in accounts:
            apart.add(r.transaction_id)
        else:
            want[r.account_id, r.transaction_at.strftime("%Y-%m")].append(r)
    got = {(r.account_id, r.statement_month): r for r in statements.read_statements(store).collect()}
    assert got.keys() == want.keys()
    for key, own in want.items():
        own.sort(key=lambda r: (r.transaction_at, r.transaction_id))
        row, account = got[key], accounts[key[0]]
        total = lambda out: sum((r.amount for r in own if r.amount is not None and r.transaction_type and (r.transaction_type in E.OUTFLOW_TYPES) == out), Decimal(0))
        assert [tuple(x) for x in row.lines] == [(r.transaction_id, r.transaction_at, r.transaction_type, r.amount, r.balance_after) for r in own]
        assert (row.opening_balance, row.closing_balance) == (own[0].balance_before, own[-1].balance_after)
        assert (row.total_in, row.total_out) == (total(False), total(True))
        assert (row.owner_name, row.currency) == (names.get(account.customer_id), account.currency)
    assert {r.transaction_id for r in store.read("without_statement").collect()} == apart

    month = min(m for _, m in want)
    before = store.locations("statements/")
    statements.write_statements(store, made.where(f"statement_month = '{month}'"), store.read("without_statement"))
    after = store.locations("statements/")
    assert {m for m in after if after[m] != before[m]} == {f"statements/{month}"}
    assert statements.read_statements(store, month).count() == sum(m == month for _, m in want)
