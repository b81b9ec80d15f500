"""Logged transactions with savepoints against a plain serial loop over their rows."""

import decimal
import os

import duckdb
import pytest

from tessera.operators.transactions import run_transactions
from tessera.plans import ledger


def serial_transactions(accounts, log):
    """Run the transactions one by one: (outcomes, kept log ids, balances)."""
    balance = dict(accounts)
    logs = {}
    for row in sorted(log, key=lambda r: (r[2], r[0])):
        logs.setdefault(row[1], []).append(row)
    outcomes, kept_ids = {}, set()
    for txn, rows in logs.items():
        kept, marks, failed, committed = [], [], False, False
        for log_id, _, _, action, name, account, amount in rows:
            action = action.strip().upper()
            if action == "CHANGE" and not failed:
                if amount is None or account not in balance or balance[account] + amount < 0:
                    failed = True
                else:
                    balance[account] += amount
                    kept.append((log_id, account, amount))
            elif action == "SAVEPOINT" and not failed:
                marks.append((name, len(kept)))
            elif action == "ROLLBACK TO":
                if name is None or name not in [mark for mark, _ in marks]:
                    failed = True
                    continue
                while marks[-1][0] != name:
                    marks.pop()
                for _, undone, by in kept[marks[-1][1]:]:
                    balance[undone] -= by
                del kept[marks[-1][1]:]
                failed = False
            elif action in ("COMMIT", "ROLLBACK"):
                committed = action == "COMMIT" and not failed
                break
        if not committed:
            for _, account, amount in kept:
                balance[account] -= amount
            kept = []
        outcomes[txn] = (committed, len(kept), sum((a for *_, a in kept), decimal.Decimal(0)))
        kept_ids.update(log_id for log_id, *_ in kept)
    return outcomes, kept_ids, balance


LOG = "log_id, txn_id, logged_at, action, savepoint, account_number, amount"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_transactions_are_serial(spark, data_root, tmp_path, folder):
    data = os.path.join(data_root, folder)
    accounts = duckdb.sql(f"SELECT account_number, balance FROM '{data}/accounts.parquet'").fetchall()
    log = duckdb.sql(f"SELECT {LOG} FROM '{data}/transaction_log.parquet'").fetchall()
    outcomes, kept, balance = serial_transactions(accounts, log)
    got = ledger.run_transactions(spark, data, str(tmp_path))
    assert {r.txn_id: (r.committed, r.changes, r.net) for r in got.collect()} == outcomes
    assert {r.log_id for r in spark.read.parquet(f"{tmp_path}/journal").collect()} == kept
    assert {r.account_number: r.balance for r in spark.read.parquet(f"{tmp_path}/accounts").collect()} == balance


def test_failures_reach_other_accounts_and_savepoints_undo_them(spark):
    """A made-up log: transactions that fail on one account after changing another."""
    accounts = [("a", decimal.Decimal(10)), ("b", decimal.Decimal(0)), ("c", decimal.Decimal(-5))]
    steps = [
        (1, [("CHANGE", None, "b", 4), ("CHANGE", None, "a", -20), ("COMMIT", None, None, None)]),
        (2, [("CHANGE", None, "a", -3), ("SAVEPOINT", "s", None, None), ("CHANGE", None, "b", -1), ("CHANGE", None, "a", -1),
             ("ROLLBACK TO", "s", None, None), ("CHANGE", None, "b", 3), ("COMMIT", None, None, None), ("CHANGE", None, "b", 9)]),
        (3, [("CHANGE", None, "b", -3), ("ROLLBACK TO", "never", None, None), ("COMMIT", None, None, None)]),
        (4, [("CHANGE", None, "b", -3), ("CHANGE", None, "c", 2), ("COMMIT", None, None, None)]),
        (5, [("SAVEPOINT", None, None, None), ("CHANGE", None, "b", -3), ("ROLLBACK TO", None, None, None), ("COMMIT", None, None, None)]),
        (6, [(" commit ", None, None, None)]),
        (7, [("CHANGE", None, "b", -3), ("CHANGE", None, "a", 3), ("commit", None, None, None)]),
        (8, [("CHANGE", None, "a", 1)]),
        (9, [("CHANGE", None, "nobody", 1), ("COMMIT", None, None, None)]),
    ]
    log, at = [], 0
    for txn, rows in steps:
        for action, name, account, amount in rows:
            at += 1
            log.append((at, txn, at, action, name, account, None if amount is None else decimal.Decimal(amount)))
    columns = "log_id long, txn_id long, logged_at long, action string, savepoint string, account_number string, amount decimal(15,2)"
    table = spark.createDataFrame([(n + 1, number, balance) for n, (number, balance) in enumerate(accounts)],
                                  "account_id long, account_number string, balance decimal(15,2)")
    outcomes, kept, _ = serial_transactions(accounts, log)
    for chunk_legs in (50_000, 1):
        done = run_transactions(table, spark.createDataFrame(log, columns), chunk_legs)
        assert {r.txn_id: (r.committed, r.changes, r.net) for r in done.outcomes.collect()} == outcomes
        assert {r.log_id for r in done.journal.collect()} == kept
    assert [outcomes[t][0] for t in range(1, 10)] == [False, True, False, False, False, True, True, False, False]
