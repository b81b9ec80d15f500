"""Ledger jobs: settlement, journal legs, two-phase votes, posting, sagas and fulfilment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import norm_upper
from tessera.operators import changes, fulfilment, ledger, saga, transactions
from tessera.session import new_run_dir
from tessera.sources.tables import read_table, stored


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def transfer_settlement(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        previous: str | None = None) -> DataFrame:
    """Settle every request serially; store accounts, journal, rejected requests and outcomes.

    With ``previous`` (the folder of an earlier run) the accounts start from that
    run's balances and requests it already settled are carried over unchanged,
    so a rerun settles no request twice.
    """
    out = out_dir or new_run_dir(spark, "transfer_settlement")
    accounts = (spark.read.parquet(f"{previous}/accounts") if previous
                else _t(spark, data_dir, "accounts"))
    requests = _t(spark, data_dir, "transfer_requests")
    done = None
    if previous:
        done = spark.read.parquet(f"{previous}/outcomes")
        requests = requests.join(done.select("request_id"), "request_id", "left_anti")
    s = ledger.settle_requests(accounts, requests)
    journal = ledger.posted_journal(s.legs)
    ledger.apply_journal(accounts, journal).write.mode("overwrite").parquet(f"{out}/accounts")
    journal.write.mode("overwrite").parquet(f"{out}/journal")
    outcomes = s.outcomes if done is None else s.outcomes.unionByName(done)
    outcomes.write.mode("overwrite").parquet(f"{out}/outcomes")
    result = spark.read.parquet(f"{out}/outcomes")
    (requests.join(result.filter(~F.col("accepted")), "request_id", "left_semi")
     .write.mode("overwrite").parquet(f"{out}/rejected"))
    return result


def transfer_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A debit and a credit journal row for each transfer naming both accounts."""
    return ledger.transfer_legs(_t(spark, data_dir, "transfer_requests")).select(
        "request_id", "leg", "account_number", "signed_amount", "description")


TRANSFER_LEGS_SQL = """
SELECT request_id, 'DEBITO' AS leg, from_account AS account_number,
       CAST(-amount AS DECIMAL(15,2)) AS signed_amount, 'Debito a favor de ' || to_account AS description
FROM transfer_requests WHERE upper(trim(kind)) = 'TRANSFER'
  AND from_account IS NOT NULL AND to_account IS NOT NULL
UNION ALL
SELECT request_id, 'CREDITO', to_account, CAST(amount AS DECIMAL(15,2)), 'Credito desde ' || from_account
FROM transfer_requests WHERE upper(trim(kind)) = 'TRANSFER'
  AND from_account IS NOT NULL AND to_account IS NOT NULL
"""


def prepare_debits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debit votes against the opening balances."""
    return ledger.prepare_debits(_t(spark, data_dir, "accounts"),
                                 _t(spark, data_dir, "transfer_requests"))


PREPARE_DEBITS_SQL = """
SELECT r.request_id,
       coalesce(a.account_number IS NOT NULL AND r.amount > 0 AND a.balance >= r.amount, false) AS vote,
       CASE WHEN coalesce(a.account_number IS NOT NULL AND r.amount > 0 AND a.balance >= r.amount, false)
            THEN 'PREPARED' ELSE 'ABORTED' END AS leg_state
FROM transfer_requests r LEFT JOIN accounts a ON a.account_number = r.from_account
WHERE r.from_account IS NOT NULL AND upper(trim(r.kind)) IN ('TRANSFER', 'WITHDRAWAL')
"""


def prepare_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit votes: the receiving account exists."""
    return ledger.prepare_credits(_t(spark, data_dir, "accounts"),
                                  _t(spark, data_dir, "transfer_requests"))


PREPARE_CREDITS_SQL = """
SELECT r.request_id, a.account_number IS NOT NULL AS vote
FROM transfer_requests r LEFT JOIN accounts a ON a.account_number = r.to_account
WHERE r.to_account IS NOT NULL AND upper(trim(r.kind)) IN ('TRANSFER', 'DEPOSIT')
"""


def decide_votes(spark: SparkSession, data_dir: str, required: int = 2) -> DataFrame:
    """COMMIT, ABORT or WAITING per transaction from each branch's latest vote."""
    return ledger.decide_votes(_t(spark, data_dir, "branch_votes"), required)


DECIDE_VOTES_SQL = """
WITH v AS (SELECT txn_id, branch, upper(trim(vote)) AS vote, voted_at, vote_id
           FROM branch_votes WHERE vote IS NOT NULL),
l AS (SELECT txn_id, branch, arg_max(vote, (voted_at, vote_id)) AS vote FROM v GROUP BY txn_id, branch),
t AS (SELECT txn_id, count(*) FILTER (WHERE vote = 'COMMIT') AS c,
             count(*) FILTER (WHERE vote = 'ABORT') AS a FROM l GROUP BY txn_id),
x AS (SELECT DISTINCT txn_id FROM branch_votes)
SELECT x.txn_id, CAST(coalesce(c, 0) AS BIGINT) AS commits, CAST(coalesce(a, 0) AS BIGINT) AS aborts,
       CASE WHEN coalesce(c, 0) >= 2 THEN 'COMMIT' WHEN coalesce(a, 0) > 0 THEN 'ABORT'
            ELSE 'WAITING' END AS decision
FROM x LEFT JOIN t ON t.txn_id = x.txn_id
"""


def _settled(spark: SparkSession, data_dir: str, settlement: str | None) -> str:
    """The folder of a settlement: the given one, or that of a new run."""
    if settlement is None:
        settlement = new_run_dir(spark, "transfer_settlement")
        transfer_settlement(spark, data_dir, settlement)
    return settlement


def reconcile_branches(spark: SparkSession, data_dir: str, settlement: str | None = None) -> DataFrame:
    """Per settled transfer and branch, the net of its posted legs.

    ``settlement`` is the folder of an earlier ``transfer_settlement``, whose journal is then read.
    """
    journal = spark.read.parquet(f"{_settled(spark, data_dir, settlement)}/journal")
    transfers = ledger.normalize_requests(_t(spark, data_dir, "transfer_requests")).filter(F.col("kind") == "TRANSFER")
    return ledger.reconcile_branches(journal.join(transfers, "request_id", "left_semi")).select(
        "request_id", "branch", "net")


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly statement of every account over the settled requests."""
    settled = ledger.settle_requests(_t(spark, data_dir, "accounts"), _t(spark, data_dir, "transfer_requests"))
    return ledger.statements(settled.legs)


def double_payments(spark: SparkSession, data_dir: str, window: int = 120, settlement: str | None = None) -> DataFrame:
    """Requests sent again within ``window`` seconds, and whether their money moved again."""
    outcomes = spark.read.parquet(f"{_settled(spark, data_dir, settlement)}/outcomes")
    return ledger.payment_retries(_t(spark, data_dir, "transfer_requests"), outcomes, window)


def signed_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net of all transfer legs per account, accepted or not; 0 without legs."""
    return ledger.signed_net(_t(spark, data_dir, "accounts"),
                             ledger.transfer_legs(_t(spark, data_dir, "transfer_requests")))


SIGNED_NET_SQL = """
WITH t AS (SELECT * FROM transfer_requests WHERE upper(trim(kind)) = 'TRANSFER'
           AND from_account IS NOT NULL AND to_account IS NOT NULL AND amount IS NOT NULL),
legs AS (SELECT from_account AS acct, -amount AS amt FROM t UNION ALL SELECT to_account, amount FROM t),
n AS (SELECT acct, sum(amt) AS s FROM legs GROUP BY acct)
SELECT a.account_id, CAST(coalesce(n.s, 0) AS DECIMAL(25,2)) AS net
FROM accounts a LEFT JOIN n ON n.acct = a.account_number
"""


def prepared_legs(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Transfer legs, PREPARED when both sides voted yes, else ABORTED."""
    d = ledger.prepare_debits(accounts, requests).select("request_id", F.col("vote").alias("_d"))
    c = ledger.prepare_credits(accounts, requests).select("request_id", F.col("vote").alias("_c"))
    legs = ledger.transfer_legs(requests)
    both = F.coalesce(F.col("_d") & F.col("_c"), F.lit(False))
    return (legs.join(d, "request_id", "left").join(c, "request_id", "left")
            .withColumn("state", F.when(both, "PREPARED").otherwise("ABORTED"))
            .drop("_d", "_c"))


def post_legs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Post prepared legs against the opening balances and store accounts, legs and control.

    Posting the stored legs again leaves the stored accounts unchanged, because
    applied legs are stored as COMMITTED.
    """
    out = out_dir or new_run_dir(spark, "post_legs")
    accounts = _t(spark, data_dir, "accounts")
    legs = prepared_legs(accounts, _t(spark, data_dir, "transfer_requests"))
    posted = ledger.post_legs(accounts, legs)
    posted.accounts.write.mode("overwrite").parquet(f"{out}/accounts")
    posted.legs.write.mode("overwrite").parquet(f"{out}/legs")
    posted.control.write.mode("overwrite").parquet(f"{out}/control")
    return spark.read.parquet(f"{out}/accounts").select("account_id", "balance", "version")


POST_LEGS_SQL = """
WITH r AS (SELECT * FROM transfer_requests WHERE upper(trim(kind)) = 'TRANSFER'
           AND from_account IS NOT NULL AND to_account IS NOT NULL),
ok AS (SELECT r.* FROM r JOIN accounts f ON f.account_number = r.from_account
       JOIN accounts t ON t.account_number = r.to_account
       WHERE r.amount > 0 AND f.balance >= r.amount),
legs AS (SELECT from_account AS acct, -amount AS amt FROM ok UNION ALL SELECT to_account, amount FROM ok),
n AS (SELECT acct, sum(amt) AS s, count(*) AS k FROM legs GROUP BY acct)
SELECT a.account_id, CAST(a.balance + coalesce(n.s, 0) AS DECIMAL(15,2)) AS balance,
       CAST(a.version + coalesce(n.k, 0) AS INTEGER) AS version
FROM accounts a LEFT JOIN n ON n.acct = a.account_number
"""


def abort_legs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Abort the journalled transfers that a side voted against; store legs and transaction states.

    Every transfer that ``post_legs`` does not apply ends here. Returns its two legs.
    """
    out = out_dir or new_run_dir(spark, "abort_legs")
    voted = prepared_legs(_t(spark, data_dir, "accounts"), _t(spark, data_dir, "transfer_requests").distinct())
    refused = voted.filter(F.col("state") == "ABORTED").select("request_id")
    aborted = ledger.abort_legs(voted.withColumn("state", F.lit("PREPARED")), refused)
    aborted.legs.write.mode("overwrite").parquet(f"{out}/legs")
    aborted.control.write.mode("overwrite").parquet(f"{out}/control")
    return (spark.read.parquet(f"{out}/legs").filter(F.col("state") == "ABORTED")
            .join(spark.read.parquet(f"{out}/control"), "request_id")
            .select("request_id", "leg", "account_number", F.col("state").alias("leg_state"),
                    F.col("global_state").alias("transaction_state")))


ABORT_LEGS_SQL = """
WITH r AS (SELECT DISTINCT * FROM transfer_requests WHERE upper(trim(kind)) = 'TRANSFER'
           AND from_account IS NOT NULL AND to_account IS NOT NULL),
no AS (SELECT r.* FROM r LEFT JOIN accounts f ON f.account_number = r.from_account
       LEFT JOIN accounts t ON t.account_number = r.to_account
       WHERE NOT coalesce(t.account_number IS NOT NULL AND r.amount > 0 AND f.balance >= r.amount, false))
SELECT request_id, 'DEBITO' AS leg, from_account AS account_number, 'ABORTED' AS leg_state,
       'ABORTADA' AS transaction_state FROM no
UNION ALL
SELECT request_id, 'CREDITO', to_account, 'ABORTED', 'ABORTADA' FROM no
"""


def business_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """``TXN-<yyyyMMddHHmmss>-<request_id>`` per request."""
    return ledger.business_ids(_t(spark, data_dir, "transfer_requests"), "TXN", "requested_at",
                               "request_id").select("request_id", "txn_id")


BUSINESS_IDS_SQL = """
SELECT request_id, 'TXN-' || strftime(requested_at, '%Y%m%d%H%M%S') || '-' || CAST(request_id AS VARCHAR)
       AS txn_id FROM transfer_requests
"""


def elapsed_ms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole milliseconds from request to arrival."""
    r = _t(spark, data_dir, "transfer_requests")
    return r.select("request_id", ledger.elapsed_ms("requested_at", "received_at").alias("elapsed_ms"))


ELAPSED_MS_SQL = """
SELECT request_id, CAST(trunc((epoch_us(received_at) - epoch_us(requested_at)) / 1000) AS BIGINT)
       AS elapsed_ms FROM transfer_requests
"""


# --- sagas -----------------------------------------------------------------------------------------

def _outcomes(spark: SparkSession, data_dir: str, sagas: str | None) -> DataFrame:
    """Saga outcomes: those stored at ``sagas``, or of a new run."""
    return spark.read.parquet(sagas or _run_sagas(spark, data_dir, new_run_dir(spark, "sagas")))


def _run_sagas(spark: SparkSession, data_dir: str, out: str) -> str:
    saga.saga_outcomes(_t(spark, data_dir, "accounts"), _t(spark, data_dir, "transfer_requests")).write.mode("overwrite").parquet(out)
    return out


def saga_outcomes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """State, step reached and message of every transfer saga, run in request order.

    Stored at ``out_dir``; the reports below read that folder when it is given to them as ``sagas``.
    """
    stored = _run_sagas(spark, data_dir, out_dir or new_run_dir(spark, "sagas"))
    return spark.read.parquet(stored).select("request_id", "state", "step_reached", "message")


def saga_steps(spark: SparkSession, data_dir: str, sagas: str | None = None) -> DataFrame:
    """Three step rows per saga."""
    return saga.saga_steps(_outcomes(spark, data_dir, sagas))


def saga_events(spark: SparkSession, data_dir: str, sagas: str | None = None) -> DataFrame:
    """Ordered event trail per saga."""
    return saga.saga_events(_outcomes(spark, data_dir, sagas))


def saga_compensations(spark: SparkSession, data_dir: str, sagas: str | None = None) -> DataFrame:
    """Undo actions of executed steps of sagas that did not complete, last first."""
    return saga.saga_compensations(saga.saga_steps(_outcomes(spark, data_dir, sagas)))


def saga_balances(spark: SparkSession, data_dir: str, out_dir: str | None = None, sagas: str | None = None) -> DataFrame:
    """Accounts after all completed sagas, stored as a new accounts table."""
    out = out_dir or new_run_dir(spark, "saga_balances")
    accounts = _t(spark, data_dir, "accounts")
    saga.saga_balances(accounts, _outcomes(spark, data_dir, sagas)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def children_of_latest(spark: SparkSession, data_dir: str, sagas: str | None = None) -> DataFrame:
    """The event trail of the most recently started saga."""
    o = _outcomes(spark, data_dir, sagas)
    return saga.children_of_latest(o, saga.saga_events(o))


# --- fulfilment ------------------------------------------------------------------------------------

def fulfil_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fulfil orders in sequence against stock; store stock, confirmed and rejected orders."""
    out = out_dir or new_run_dir(spark, "fulfil_orders")
    orders = _t(spark, data_dir, "purchase_orders").distinct()
    lines = _t(spark, data_dir, "order_lines").distinct()
    # Written once: every later read would otherwise look for copies again.
    orders, lines = stored(orders, "orders"), stored(lines, "lines")
    f = fulfilment.fulfil(orders, lines, _t(spark, data_dir, "products"))
    f.decisions.write.mode("overwrite").parquet(f"{out}/decisions")
    result = spark.read.parquet(f"{out}/decisions")
    f.stock.write.mode("overwrite").parquet(f"{out}/products")
    f.lines.write.mode("overwrite").parquet(f"{out}/confirmed_lines")
    (orders.join(result.filter("accepted"), "order_id", "left_semi")
     .withColumn("status", F.lit("CONFIRMADO")).drop("total")
     .join(result.select("order_id", "total"), "order_id")
     .write.mode("overwrite").parquet(f"{out}/confirmed_orders"))
    (orders.join(result.filter(~F.col("accepted")), "order_id", "left_semi")
     .write.mode("overwrite").parquet(f"{out}/rejected_orders"))
    return result


def surviving_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance changes of logged transactions that no rollback undoes.

    A transaction ends at its first COMMIT or ROLLBACK, and later rows are ignored. Open ones
    keep their changes. A savepoint without a name counts for nothing.
    """
    by_time = Window.partitionBy("txn_id").orderBy("logged_at", "log_id")
    log = (read_table(spark, data_dir, "transaction_log")
           .withColumn("kind", F.translate(norm_upper("action"), " ", "_"))
           .withColumn("seq", F.row_number().over(by_time).cast("long")))
    ends = F.min(F.when(F.col("kind").isin("COMMIT", "ROLLBACK"), F.col("seq"))).over(Window.partitionBy("txn_id"))
    valid = ~F.col("kind").isin("SAVEPOINT", "ROLLBACK_TO") | F.col("savepoint").isNotNull()
    running = log.withColumn("_end", ends).filter((F.col("_end").isNull() | (F.col("seq") <= F.col("_end"))) & valid)
    return changes.surviving_changes(running, ["txn_id"], name="savepoint").select(
        "txn_id", "log_id", "account_number", "amount")


def run_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the logged multi-step transactions against the accounts; store new accounts, journal and outcomes.

    Savepoints and rollbacks undo changes, and a change that a balance cannot bear fails its transaction.
    """
    out = out_dir or new_run_dir(spark, "run_transactions")
    accounts = _t(spark, data_dir, "accounts")
    done = transactions.run_transactions(accounts, _t(spark, data_dir, "transaction_log"))
    done.journal.write.mode("overwrite").parquet(f"{out}/journal")
    ledger.apply_journal(accounts, spark.read.parquet(f"{out}/journal")).write.mode("overwrite").parquet(f"{out}/accounts")
    done.outcomes.write.mode("overwrite").parquet(f"{out}/outcomes")
    return spark.read.parquet(f"{out}/outcomes")
