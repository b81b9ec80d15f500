"""Serial folds with hot keys cut into chunks, against plain loops over the same rows."""

import os
import random

import pytest

from tessera.operators import fulfilment, ledger
from tests.test_ledger import serial_fulfilment, serial_settlement


def _serial_fold(rows, opening):
    bal, out = dict(opening), {}
    for key, o1, o2, amount, is_debit in sorted(rows, key=lambda r: (r[1], r[2])):
        ok = not is_debit or bal[key] >= amount
        if ok:
            bal[key] += -amount if is_debit else amount
        out[o2] = (ok, bal[key])
    return out


@pytest.fixture(scope="module")
def tables(spark, sf01):
    def read(name):
        return spark.read.parquet(f"{sf01}/{name}.parquet")
    return read


def test_settlement_with_split_accounts_is_serial(spark, sf01, tables):
    want, _ = serial_settlement(sf01)
    s = ledger.settle_requests(tables("accounts"), tables("transfer_requests"), chunk_legs=20)
    got = {r.request_id: (r.accepted, r.from_balance_after, r.to_balance_after)
           for r in s.outcomes.collect()}
    assert got == want


def test_fulfilment_with_split_products_is_serial(spark, sf01, tables):
    want, stock = serial_fulfilment(sf01)
    f = fulfilment.fulfil(tables("purchase_orders").distinct(), tables("order_lines").distinct(),
                          tables("products"), chunk_legs=500)
    assert {r.order_id: r.accepted for r in f.decisions.collect()} == {k: v[0] for k, v in want.items()}
    assert {r.product_id: r.stock for r in f.stock.collect()} == stock


def test_fulfilment_in_several_replays_is_serial(spark, sf01, tables):
    # What each replay leaves in stock settles many of the later orders.
    want, stock = serial_fulfilment(sf01)
    f = fulfilment.fulfil(tables("purchase_orders").distinct(), tables("order_lines").distinct(),
                          tables("products"), replay_legs=1500)
    assert {r.order_id: r.accepted for r in f.decisions.collect()} == {k: v[0] for k, v in want.items()}
    assert {r.product_id: r.stock for r in f.stock.collect()} == stock


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_fulfilment_with_tiny_chunks_is_serial(spark, odd):
    # Three legs per chunk, so that most balances cross many chunks.
    want, stock = serial_fulfilment(odd)

    def read(name):
        return spark.read.parquet(f"{odd}/{name}.parquet")

    f = fulfilment.fulfil(read("purchase_orders").distinct(), read("order_lines").distinct(),
                          read("products"), chunk_legs=3)
    assert {r.order_id: r.accepted for r in f.decisions.collect()} == {k: v[0] for k, v in want.items()}
    assert {r.product_id: r.stock for r in f.stock.collect()} == stock
