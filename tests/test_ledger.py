"""Ledger jobs against DuckDB statements and against plain serial loops over the rows."""

import decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from tessera.plans import ledger as L
from tessera.plans import streams
from tests.oracle import assert_same

CASES = [
    (L.transfer_legs, L.TRANSFER_LEGS_SQL),
    (L.prepare_debits, L.PREPARE_DEBITS_SQL),
    (L.prepare_credits, L.PREPARE_CREDITS_SQL),
    (L.decide_votes, L.DECIDE_VOTES_SQL),
    (L.signed_net, L.SIGNED_NET_SQL),
    (L.post_legs, L.POST_LEGS_SQL),
    (L.abort_legs, L.ABORT_LEGS_SQL),
    (L.business_ids, L.BUSINESS_IDS_SQL),
    (L.elapsed_ms, L.ELAPSED_MS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_oracle(spark, sf01, job, sql):
    assert assert_same(job(spark, sf01), sf01, sql) > 0


def _rows(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    return con.execute(sql.format(d=data_dir)).fetchall()


def serial_settlement(data_dir):
    """Apply the requests one by one, as the settlement rules state them."""
    bal = dict(_rows(data_dir, "SELECT account_number, balance FROM '{d}/accounts.parquet'"))
    reqs = _rows(data_dir, "SELECT request_id, upper(trim(kind)), from_account, to_account, amount "
                           "FROM '{d}/transfer_requests.parquet' ORDER BY requested_at, request_id")
    out = {}
    for rid, kind, fa, ta, amt in reqs:
        need_from = kind in ("TRANSFER", "WITHDRAWAL")
        need_to = kind in ("TRANSFER", "DEPOSIT")
        ok = (kind in ("TRANSFER", "WITHDRAWAL", "DEPOSIT") and amt is not None and amt > 0
              and (not need_from or fa in bal) and (not need_to or ta in bal))
        if ok and need_from and bal[fa] < amt:
            ok = False
        if ok:
            if need_from:
                bal[fa] -= amt
            if need_to:
                bal[ta] += amt
        out[rid] = (ok, bal[fa] if need_from and fa in bal else None,
                    bal[ta] if need_to and ta in bal else None)
    return out, bal


def test_settlement_is_serial(spark, sf01, tmp_path):
    want, bal = serial_settlement(sf01)
    got = L.transfer_settlement(spark, sf01, str(tmp_path / "s"))
    rows = {r.request_id: (r.accepted, r.from_balance_after, r.to_balance_after) for r in got.collect()}
    assert rows == want
    acc = spark.read.parquet(str(tmp_path / "s" / "accounts"))
    assert {r.account_number: r.balance for r in acc.collect()} == bal
    journal = spark.read.parquet(str(tmp_path / "s" / "journal"))
    legs_per_account = journal.groupBy("account_id").count()
    start = spark.read.parquet(f"{sf01}/accounts.parquet").select("account_id", "version")
    bumped = (acc.join(start.withColumnRenamed("version", "v0"), "account_id")
              .join(legs_per_account, "account_id", "left")
              .filter(F.col("version") != F.col("v0") + F.coalesce("count", F.lit(0))))
    assert bumped.count() == 0


def test_settlement_rerun_settles_nothing_twice(spark, sf01, tmp_path):
    first = str(tmp_path / "a")
    L.transfer_settlement(spark, sf01, first)
    second = str(tmp_path / "b")
    L.transfer_settlement(spark, sf01, second, previous=first)
    a = spark.read.parquet(f"{first}/accounts")
    b = spark.read.parquet(f"{second}/accounts")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert spark.read.parquet(f"{second}/journal").count() == 0


def test_reconcile_nets_to_zero(spark, sf01):
    r = L.reconcile_branches(spark, sf01)
    assert r.count() > 0
    assert r.groupBy("request_id").agg(F.sum("net").alias("s")).filter("s != 0").count() == 0


def serial_sagas(data_dir):
    bal = dict(_rows(data_dir, "SELECT account_number, balance FROM '{d}/accounts.parquet'"))
    reqs = _rows(data_dir, "SELECT request_id, from_account, to_account, amount "
                           "FROM '{d}/transfer_requests.parquet' WHERE upper(trim(kind)) = 'TRANSFER' "
                           "ORDER BY requested_at, request_id")
    out = {}
    for rid, fa, ta, amt in reqs:
        if fa not in bal or amt is None or amt <= 0 or bal[fa] < amt:
            out[rid] = ("FALLIDA", 1)
        elif ta not in bal:
            out[rid] = ("COMPENSADA", 2)
        else:
            bal[fa] -= amt
            bal[ta] += amt
            out[rid] = ("COMPLETADA", 3)
    return out, bal


def test_sagas_are_serial(spark, sf01, tmp_path):
    want, bal = serial_sagas(sf01)
    got = {r.request_id: (r.state, r.step_reached) for r in L.saga_outcomes(spark, sf01).collect()}
    assert got == want
    b = L.saga_balances(spark, sf01, str(tmp_path / "b"))
    acc = spark.read.parquet(f"{sf01}/accounts.parquet").select("account_id", "account_number")
    got_bal = {r.account_number: r.balance for r in b.join(acc, "account_id").collect()}
    assert got_bal == bal
    steps = L.saga_steps(spark, sf01)
    assert steps.count() == 3 * len(want)
    comp = L.saga_compensations(spark, sf01)
    assert comp.count() == sum(1 for s, _ in want.values() if s == "COMPENSADA")
    ev = L.saga_events(spark, sf01).groupBy("request_id").count()
    assert ev.filter("count != 3").join(
        spark.createDataFrame([(k,) for k, v in want.items() if v[0] == "FALLIDA"], "request_id long"),
        "request_id", "left_anti").count() == 0


def test_children_of_latest(spark, sf01):
    latest = _rows(sf01, "SELECT request_id FROM '{d}/transfer_requests.parquet' "
                         "WHERE upper(trim(kind)) = 'TRANSFER' ORDER BY requested_at DESC, "
                         "request_id DESC LIMIT 1")[0][0]
    rows = L.children_of_latest(spark, sf01).collect()
    assert rows and all(r.request_id == latest for r in rows)
    assert [r.seq for r in rows] == list(range(1, len(rows) + 1))


def serial_fulfilment(data_dir):
    stock = dict(_rows(data_dir, "SELECT product_id, stock FROM '{d}/products.parquet'"))
    orders = _rows(data_dir, "SELECT DISTINCT order_id, ordered_at FROM '{d}/purchase_orders.parquet' "
                             "ORDER BY ordered_at, order_id")
    lines = {}
    for oid, pid, q, p, *_ in _rows(data_dir, "SELECT DISTINCT order_id, product_id, quantity, unit_price, "
                                          "line_id, loaded_at FROM '{d}/order_lines.parquet'"):
        lines.setdefault(oid, []).append((pid, q, p))
    out = {}
    for oid, _ in orders:
        ls = lines.get(oid, [])
        need = {}
        ok = True
        for pid, q, p in ls:
            if q is None or q <= 0 or p is None or pid not in stock:
                ok = False
            else:
                need[pid] = need.get(pid, 0) + q
        if ok and any(stock[pid] < q for pid, q in need.items()):
            ok = False
        if ok:
            for pid, q in need.items():
                stock[pid] -= q
            out[oid] = (True, sum((decimal.Decimal(q) * p for _, q, p in ls), decimal.Decimal(0)))
        else:
            out[oid] = (False, None)
    return out, stock


def test_fulfilment_is_serial(spark, sf01, tmp_path):
    want, stock = serial_fulfilment(sf01)
    out = str(tmp_path / "f")
    got = L.fulfil_orders(spark, sf01, out).collect()
    assert {r.order_id: r.accepted for r in got} == {k: v[0] for k, v in want.items()}
    assert all(r.total == want[r.order_id][1] and r.status == "CONFIRMADO"
               for r in got if r.accepted)
    assert {r.product_id: r.stock for r in spark.read.parquet(f"{out}/products").collect()} == stock


def test_fulfilment_reads_tables_without_computing_them_again(spark, sf001, monkeypatch):
    calls, fulfil = [], L.fulfilment.fulfil

    def seen(orders, lines, products):
        calls.append((orders, lines, fulfil(orders, lines, products)))
        return calls[-1][2]

    monkeypatch.setattr(L.fulfilment, "fulfil", seen)
    L.fulfil_orders(spark, sf001)
    (orders, lines, done), = calls
    for table in (orders, lines):
        assert "Aggregate" not in table._jdf.queryExecution().optimizedPlan().toString()
    assert not set(lines.inputFiles()) & set(done.decisions.inputFiles())


def test_fulfilment_of_odd_rows(spark):
    """Orders made up for the test: without lines, with null values, of unknown products, and for the last piece."""
    def table(rows, schema):
        return spark.createDataFrame(rows, schema)

    price = decimal.Decimal("2.50")
    orders = table([(n, n // 2, decimal.Decimal(9), None if n == 3 else "NEW") for n in range(1, 9)],
                   "order_id long, ordered_at long, total decimal(12,2), status string")
    lines = table([(2, 1, 3, price), (2, 1, 1, price), (3, 1, None, price), (4, 1, 1, None), (5, 99, 1, price), (6, 1, 2, price),
                   (7, 1, 1, price), (7, 2, 1, price), (8, None, 1, price), (77, 1, 1, price)],
                  "order_id long, product_id long, quantity int, unit_price decimal(10,2)")
    products = table([(1, 5), (2, 4), (3, 0)], "product_id long, stock int")
    done = L.fulfilment.fulfil(orders, lines, products)
    got = {r.order_id: (r.accepted, r.total, r.status) for r in done.decisions.collect()}
    no = (False, decimal.Decimal(9), "NEW")
    assert got == {1: (True, 0, "CONFIRMADO"), 2: (True, 10, "CONFIRMADO"), 3: (*no[:2], None), 4: no, 5: no, 6: no,
                   7: (True, 5, "CONFIRMADO"), 8: no}
    assert {r.product_id: r.stock for r in done.stock.collect()} == {1: 0, 2: 3, 3: 0}
    assert sorted(r.order_id for r in done.lines.collect()) == [2, 2, 7, 7]
    nothing = L.fulfilment.fulfil(orders.limit(0), lines.limit(0), products)
    assert nothing.decisions.count() == 0 and nothing.stock.count() == 3


def test_vote_stream_equals_batch(spark, sf01):
    a = streams.stream_vote_decisions(spark, sf01)
    b = L.decide_votes(spark, sf01)
    assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_decisions_follow_the_votes(spark, tmp_path):
    """Votes made up for the test: a transaction waits, then commits; a late older vote changes nothing."""
    src, out = str(tmp_path / "src"), str(tmp_path / "out")

    def arrive(*rows):
        made = spark.createDataFrame(rows, "vote_id long, txn_id string, branch string, vote string, at string")
        (made.select("vote_id", "txn_id", "branch", "vote", F.col("at").cast("timestamp_ntz").alias("voted_at"),
                     F.col("at").cast("timestamp_ntz").alias("received_at")).coalesce(1).write.mode("append").parquet(src))
        return {r.txn_id: (r.commits, r.aborts, r.decision) for r in streams.stream_vote_decisions(spark, str(tmp_path), out, source=src).collect()}

    assert arrive((1, "a", "LIMA", "COMMIT", "2024-01-02"), (2, "b", "LIMA", None, "2024-01-02")) == {"a": (1, 0, "WAITING"), "b": (0, 0, "WAITING")}
    assert arrive((3, "a", "CUSCO", " commit ", "2024-01-03"), (4, "a", "LIMA", "ABORT", "2024-01-01")) == {"a": (2, 0, "COMMIT"), "b": (0, 0, "WAITING")}
    assert arrive((5, "b", "LIMA", "ABORT", "2024-01-01"))["b"] == (0, 1, "ABORT")
    trail = spark.read.parquet(f"{out}/decisions").filter("txn_id = 'a'").orderBy("batch").collect()
    assert [r.decision for r in trail] == ["WAITING", "COMMIT"]


def test_streams_resume_without_repeats(spark, sf01, tmp_path):
    src = str(tmp_path / "src")
    orders = spark.read.parquet(f"{sf01}/purchase_orders.parquet")
    first, second = orders.randomSplit([0.5, 0.5], seed=7)
    first.coalesce(1).write.mode("append").parquet(src)
    out = str(tmp_path / "out")
    part = streams.stream_partitioned_ingest(spark, sf01, out, source=src)
    assert part.agg(F.sum("rows")).first()[0] == first.select("order_id").distinct().count()
    # New arrivals, some repeating orders already written, then a restart on the same folder.
    second.unionByName(first.limit(100)).coalesce(1).write.mode("append").parquet(src)
    got = streams.stream_partitioned_ingest(spark, sf01, out, source=src)
    want = L.read_table(spark, sf01, "purchase_orders").distinct()
    assert got.agg(F.sum("rows")).first()[0] == want.count()
    from tessera.plans import layout
    exp = layout.sales_partitioned_write(spark, sf01)
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


def test_abort_leaves_committed_legs(spark):
    """Journal rows made up for the test."""
    legs = spark.createDataFrame([(1, "PREPARED"), (1, "COMMITTED"), (2, "PREPARED")], "request_id long, state string")
    refused = spark.createDataFrame([(1,)], "request_id long")
    once = L.ledger.abort_legs(legs, refused)
    twice = L.ledger.abort_legs(once.legs, refused)
    want = [(1, "ABORTED"), (1, "COMMITTED"), (2, "PREPARED")]
    assert sorted(map(tuple, once.legs.collect())) == sorted(map(tuple, twice.legs.collect())) == want
    assert [tuple(r) for r in twice.control.collect()] == [(1, "ABORTADA")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_surviving_changes_equal_a_serial_replay(spark, data_root, folder):
    rows = duckdb.sql(f"SELECT * FROM '{data_root}/{folder}/transaction_log.parquet' ORDER BY txn_id, logged_at, log_id")
    logs = {}
    for row in (dict(zip(rows.columns, r)) for r in rows.fetchall()):
        logs.setdefault(row["txn_id"], []).append(row)
    want = set()
    for log in logs.values():
        kept, marks = [], []
        for row in log:
            action = row["action"].strip().upper()
            if action == "CHANGE":
                kept.append(row["log_id"])
            elif action == "SAVEPOINT" and row["savepoint"] is not None:
                marks.append((row["savepoint"], len(kept)))
            elif action == "ROLLBACK TO" and row["savepoint"] in [name for name, _ in marks]:
                while marks[-1][0] != row["savepoint"]:
                    marks.pop()
                del kept[marks[-1][1]:]
            elif action == "ROLLBACK":
                kept = []
            if action in ("COMMIT", "ROLLBACK"):
                break
        want.update(kept)
    got = [r.log_id for r in L.surviving_changes(spark, f"{data_root}/{folder}").collect()]
    assert len(got) == len(set(got)) and set(got) == want and want


def test_statements_follow_the_settled_legs(spark, sf01):
    balance = dict(_rows(sf01, "SELECT account_number, balance FROM '{d}/accounts.parquet'"))
    ids = dict(_rows(sf01, "SELECT account_number, account_id FROM '{d}/accounts.parquet'"))
    accepted, _ = serial_settlement(sf01)
    want = {}
    for rid, at, kind, source, target, amount in _rows(
            sf01, "SELECT request_id, requested_at, upper(trim(kind)), from_account, to_account, amount "
                  "FROM '{d}/transfer_requests.parquet' ORDER BY requested_at, request_id"):
        sides = [(source, -1)] * (kind != "DEPOSIT") + [(target, 1)] * (kind != "WITHDRAWAL")
        for account, sign in sides if accepted[rid][0] else []:
            row = want.setdefault((ids[account], at.date().replace(day=1)), [balance[account], 0, 0, 0, None])
            balance[account] += sign * amount
            row[1 if sign > 0 else 2] += amount
            row[3] += 1
            row[4] = balance[account]
    got = {(r.account_id, r.month): [r.opening, r.paid_in, r.paid_out, r.legs, r.closing]
           for r in L.account_statements(spark, sf01).collect()}
    assert got == want


def test_retries_that_paid_again(spark, sf01):
    accepted, _ = serial_settlement(sf01)
    last, want = {}, set()
    for rid, at, *alike in _rows(sf01, "SELECT request_id, requested_at, upper(trim(kind)), from_account, to_account, amount "
                                       "FROM '{d}/transfer_requests.parquet' ORDER BY requested_at, request_id"):
        before = last.get(tuple(alike))
        if before and (at - before[0]).total_seconds() <= 120:
            _, first, attempt, paid = before
            want.add((rid, first, attempt + 1, accepted[rid][0] and paid))
            last[tuple(alike)] = (at, first, attempt + 1, paid or accepted[rid][0])
        else:
            last[tuple(alike)] = (at, rid, 1, accepted[rid][0])
    got = {tuple(r) for r in L.double_payments(spark, sf01).collect()}
    assert got == want and any(r[3] for r in got)
