"""Multi-branch ledger: journal legs, prepare votes, vote decisions, posting and settlement.

All branches' accounts form one table with a ``branch`` column, so a
cross-branch transfer is one job that posts both legs or neither; no commit
protocol between databases is needed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import norm_upper
from tessera.operators.sequential import CHUNK_LEGS, accepted_units, balances_after, cents, from_cents, replay

KINDS = ["TRANSFER", "WITHDRAWAL", "DEPOSIT"]


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Requests with ``kind`` trimmed and upper-cased."""
    return requests.withColumn("kind", norm_upper("kind"))


def transfer_legs(requests: DataFrame) -> DataFrame:
    """One DEBITO and one CREDITO journal row per transfer naming both accounts."""
    t = normalize_requests(requests).filter(
        (F.col("kind") == "TRANSFER") & F.col("from_account").isNotNull()
        & F.col("to_account").isNotNull())
    legs = F.array(
        F.struct(F.lit("DEBITO").alias("leg"), F.col("from_account").alias("account_number"),
                 (-F.col("amount")).cast("decimal(15,2)").alias("signed_amount"),
                 F.concat(F.lit("Debito a favor de "), F.col("to_account")).alias("description")),
        F.struct(F.lit("CREDITO").alias("leg"), F.col("to_account").alias("account_number"),
                 F.col("amount").cast("decimal(15,2)").alias("signed_amount"),
                 F.concat(F.lit("Credito desde "), F.col("from_account")).alias("description")))
    return t.select("request_id", "requested_at", F.inline(legs))


def _opening(accounts: DataFrame) -> DataFrame:
    return accounts.select(F.col("account_number").alias("_acct"), "balance")


def prepare_debits(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Vote per debit against opening balances: the account exists and covers a positive amount."""
    r = normalize_requests(requests).filter(
        F.col("from_account").isNotNull() & F.col("kind").isin("TRANSFER", "WITHDRAWAL"))
    j = r.join(_opening(accounts), F.col("from_account") == F.col("_acct"), "left")
    vote = (F.col("_acct").isNotNull() & (F.col("amount") > 0)
            & (F.col("balance") >= F.col("amount")))
    return j.select("request_id", F.coalesce(vote, F.lit(False)).alias("vote")).withColumn(
        "leg_state", F.when(F.col("vote"), "PREPARED").otherwise("ABORTED"))


def prepare_credits(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Vote per credit: the receiving account exists."""
    r = normalize_requests(requests).filter(
        F.col("to_account").isNotNull() & F.col("kind").isin("TRANSFER", "DEPOSIT"))
    j = r.join(_opening(accounts), F.col("to_account") == F.col("_acct"), "left")
    return j.select("request_id", F.col("_acct").isNotNull().alias("vote"))


def decide_votes(votes: DataFrame, required: int = 2) -> DataFrame:
    """COMMIT when enough branches commit, else ABORT on any abort, else WAITING.

    Only each branch's latest non-null vote counts, tallied across branches.
    """
    return tally_votes(latest_votes(votes), required)


def latest_votes(votes: DataFrame) -> DataFrame:
    """(txn_id, branch, vote): each branch's latest non-null vote, null when it has none."""
    v = votes.withColumn("vote", norm_upper("vote"))
    order = F.when(F.col("vote").isNotNull(), F.struct("voted_at", "vote_id"))
    return v.groupBy("txn_id", "branch").agg(F.max_by("vote", order).alias("vote"))


def tally_votes(latest: DataFrame, required: int = 2) -> DataFrame:
    """Commits, aborts and the decision per transaction from one vote per branch."""
    return decision_of(latest.groupBy("txn_id").agg(
        F.count_if(F.col("vote") == "COMMIT").alias("commits"),
        F.count_if(F.col("vote") == "ABORT").alias("aborts")), required)


def decision_of(tally: DataFrame, required: int = 2) -> DataFrame:
    return tally.withColumn("decision", F.when(F.col("commits") >= required, "COMMIT")
                            .when(F.col("aborts") > 0, "ABORT").otherwise("WAITING"))


class Posting(NamedTuple):
    accounts: DataFrame
    legs: DataFrame
    control: DataFrame


def post_legs(accounts: DataFrame, legs: DataFrame) -> Posting:
    """Apply PREPARED legs (``account_number``, ``signed_amount``, ``state``) together.

    Each account changes by the sum of its prepared legs and its version rises
    by one per leg; applied legs become COMMITTED and their transactions
    CONFIRMADA, so posting the result again changes nothing.
    """
    prepared = legs.filter(F.col("state") == "PREPARED")
    per = prepared.groupBy("account_number").agg(F.sum("signed_amount").alias("_delta"),
                                                 F.count(F.lit(1)).alias("_legs"))
    new_accounts = (accounts.join(per, "account_number", "left")
                    .withColumn("balance", (F.col("balance") + F.coalesce("_delta", F.lit(0)))
                                .cast("decimal(15,2)"))
                    .withColumn("version", (F.col("version") + F.coalesce("_legs", F.lit(0)))
                                .cast("int"))
                    .drop("_delta", "_legs"))
    new_legs = legs.withColumn("state", F.when(F.col("state") == "PREPARED", "COMMITTED")
                               .otherwise(F.col("state")))
    control = (prepared.select("request_id").distinct()
               .withColumn("global_state", F.lit("CONFIRMADA")))
    return Posting(new_accounts.select(*accounts.columns), new_legs, control)


class Abort(NamedTuple):
    legs: DataFrame
    control: DataFrame


def abort_legs(legs: DataFrame, refused: DataFrame) -> Abort:
    """Mark the legs of the ``refused`` requests (request_id) ABORTED and their transactions ABORTADA.

    Legs that are already COMMITTED stay so, no balance changes, and aborting
    the result again changes nothing.
    """
    open_legs = F.coalesce(F.col("state") != "COMMITTED", F.lit(True))
    gone = refused.select("request_id").distinct().withColumn("_refused", F.lit(True))
    marked = (legs.join(gone, "request_id", "left")
              .withColumn("state", F.when(F.col("_refused") & open_legs, "ABORTED").otherwise(F.col("state")))
              .select(*legs.columns))
    control = (marked.filter(F.col("state") == "ABORTED").select("request_id").distinct()
               .withColumn("global_state", F.lit("ABORTADA")))
    return Abort(marked, control)


def signed_net(accounts: DataFrame, legs: DataFrame) -> DataFrame:
    """Net signed movement per account (credits positive); 0 when it has no leg."""
    per = (legs.filter(F.col("signed_amount").isNotNull())
           .groupBy("account_number").agg(F.sum("signed_amount").alias("_net")))
    return accounts.join(per, "account_number", "left").select(
        "account_id", F.coalesce("_net", F.lit(0)).cast("decimal(25,2)").alias("net"))


def business_ids(df: DataFrame, prefix: str, ts: str, key: str, out: str = "txn_id") -> DataFrame:
    """``<prefix>-<yyyyMMddHHmmss>-<key>``: time-stamped and unique through the key."""
    return df.withColumn(out, F.concat_ws("-", F.lit(prefix), F.date_format(ts, "yyyyMMddHHmmss"),
                                          F.col(key).cast("string")))


def elapsed_ms(start: str, end: str) -> F.Column:
    """Whole milliseconds from ``start`` to ``end``, truncated toward zero."""
    return F.expr(f"(unix_micros(CAST(`{end}` AS TIMESTAMP)) - "
                  f"unix_micros(CAST(`{start}` AS TIMESTAMP))) div 1000")


# --- serial settlement --------------------------------------------------------------------------

class Settlement(NamedTuple):
    outcomes: DataFrame   # request_id, accepted, from_balance_after, to_balance_after
    legs: DataFrame       # folded legs: request_id, key, is_debit, applied, funds_ok, ...
    rounds: int


def candidate_legs(accounts: DataFrame, requests: DataFrame, kinds_debit: list[str],
                   kinds_credit: list[str]) -> DataFrame:
    """Debit and credit legs of each request on the accounts that exist.

    Columns: request_id, kind, amount, key (account number), account_id, branch,
    o1/o2/o3 (request time, request id, debit before credit), opening and
    amount in cents, is_debit.
    """
    r = normalize_requests(requests)
    debit = r.filter(F.col("kind").isin(*kinds_debit) & F.col("from_account").isNotNull()).select(
        "request_id", "requested_at", "kind", "amount", F.col("from_account").alias("key"),
        F.lit(True).alias("is_debit"))
    credit = r.filter(F.col("kind").isin(*kinds_credit) & F.col("to_account").isNotNull()).select(
        "request_id", "requested_at", "kind", "amount", F.col("to_account").alias("key"),
        F.lit(False).alias("is_debit"))
    acc = accounts.select(F.col("account_number").alias("key"), "account_id", "branch",
                          cents("balance").alias("opening"))
    return (debit.unionByName(credit).join(acc, "key")
            .select("request_id", "kind", F.col("amount").alias("amount_dec"), "key",
                    "account_id", "branch", F.col("requested_at").alias("o1"),
                    F.col("request_id").alias("o2"),
                    F.when(F.col("is_debit"), 0).otherwise(1).alias("o3"), "opening",
                    cents(F.coalesce("amount", F.lit(0))).alias("amount"), "is_debit"))


def _needs(kinds_debit, kinds_credit):
    return (F.col("kind").isin(*kinds_debit), F.col("kind").isin(*kinds_credit))


def settle_requests(accounts: DataFrame, requests: DataFrame,
                    kinds_debit: tuple[str, ...] = ("TRANSFER", "WITHDRAWAL"),
                    kinds_credit: tuple[str, ...] = ("TRANSFER", "DEPOSIT"),
                    chunk_legs: int = CHUNK_LEGS) -> Settlement:
    """Apply requests one at a time in (requested_at, request_id) order, serially exact.

    A request is refused when its amount is null or not positive, an account it
    needs is null or unknown, its kind is unknown, or its debit would overdraw.
    """
    legs = candidate_legs(accounts, requests, list(kinds_debit), list(kinds_credit))
    known = legs.groupBy("request_id").agg(F.max(F.col("is_debit").cast("int")).alias("_hd"),
                                            F.max((~F.col("is_debit")).cast("int")).alias("_hc"))
    r = normalize_requests(requests).select("request_id", "kind", "amount")
    need_d, need_c = _needs(kinds_debit, kinds_credit)
    base = (r.join(known, "request_id", "left")
            .select("request_id", (F.col("kind").isin(*set(kinds_debit) | set(kinds_credit))
                                   & (F.col("amount") > 0)
                                   & (~need_d | (F.col("_hd") == 1))
                                   & (~need_c | (F.col("_hc") == 1))).alias("base_ok")))
    replayed = replay(legs.join(base, "request_id").withColumn("unit", F.col("request_id")), chunk_legs=chunk_legs)
    folded = balances_after(replayed)
    decisions = accepted_units(replayed).withColumnRenamed("unit", "request_id")
    per = folded.groupBy("request_id").agg(
        F.max(F.when(F.col("is_debit"), F.col("balance_after"))).alias("_from"),
        F.max(F.when(~F.col("is_debit"), F.col("balance_after"))).alias("_to"),
        F.max(F.when(F.col("is_debit"), F.col("key"))).alias("_fk"),
        F.max(F.when(~F.col("is_debit"), F.col("key"))).alias("_tk"))
    from_after = F.when(F.col("_fk") == F.col("_tk"), F.col("_to")).otherwise(F.col("_from"))
    outcomes = (r.select("request_id").join(decisions, "request_id", "left")
                .join(per, "request_id", "left")
                .select("request_id", F.coalesce("ok", F.lit(False)).alias("accepted"),
                        from_cents(from_after).alias("from_balance_after"),
                        from_cents("_to").alias("to_balance_after")))
    return Settlement(outcomes, folded, replayed.rounds)


def posted_journal(folded: DataFrame) -> DataFrame:
    """One journal row per applied leg, with its signed amount."""
    return (folded.filter("applied")
            .select("request_id", F.when(F.col("is_debit"), "DEBITO").otherwise("CREDITO").alias("leg"),
                    "account_id", F.col("key").alias("account_number"), "branch",
                    F.when(F.col("is_debit"), -F.col("amount_dec")).otherwise(F.col("amount_dec"))
                    .cast("decimal(15,2)").alias("signed_amount"),
                    F.col("o1").alias("posted_at")))


def apply_journal(accounts: DataFrame, journal: DataFrame) -> DataFrame:
    """Accounts after their journal legs: balance moves, version +1 per leg, time stamped."""
    per = journal.groupBy("account_id").agg(F.sum("signed_amount").alias("_d"),
                                            F.count(F.lit(1)).alias("_n"),
                                            F.max("posted_at").alias("_t"))
    return (accounts.join(per, "account_id", "left")
            .withColumn("balance", (F.col("balance") + F.coalesce("_d", F.lit(0))).cast("decimal(15,2)"))
            .withColumn("version", (F.col("version") + F.coalesce("_n", F.lit(0))).cast("int"))
            .withColumn("last_modified", F.coalesce("_t", "last_modified"))
            .select(*accounts.columns))


def reconcile_branches(journal: DataFrame) -> DataFrame:
    """Net per (request, branch) of posted transfer legs; each request sums to zero."""
    net = journal.groupBy("request_id", "branch").agg(
        F.sum("signed_amount").cast("decimal(25,2)").alias("net"))
    check = F.sum("net").over(Window.partitionBy("request_id"))
    return net.withColumn("request_net", check)


def statements(legs: DataFrame) -> DataFrame:
    """Monthly statement per account from settled ``legs``: opening, paid_in, paid_out, legs, closing.

    Months without a posted leg have no row. A transfer to the paying account itself counts as both.
    """
    order = F.struct("o1", "o2", "o3")
    signed = F.when(F.col("is_debit"), -F.col("amount")).otherwise(F.col("amount"))
    per = (legs.filter("applied").withColumn("month", F.trunc("o1", "month"))
           .groupBy("account_id", "month").agg(
               F.min_by(F.col("balance_after") - signed, order).alias("opening"),
               F.sum(F.when(~F.col("is_debit"), F.col("amount")).otherwise(0)).alias("paid_in"),
               F.sum(F.when(F.col("is_debit"), F.col("amount")).otherwise(0)).alias("paid_out"),
               F.count("*").alias("legs"), F.max_by("balance_after", order).alias("closing")))
    return per.select("account_id", "month", *[from_cents(c, 25).alias(c) for c in ("opening", "paid_in", "paid_out")],
                      "legs", from_cents("closing", 25).alias("closing"))


def payment_retries(requests: DataFrame, outcomes: DataFrame, window: int) -> DataFrame:
    """Requests that repeat the alike one before them at most ``window`` seconds later.

    Alike means equal in kind, accounts and amount. A chain of retries belongs to the request
    that began it. ``paid_again`` tells that a retry and an earlier request of its payment were both accepted.
    """
    alike = Window.partitionBy("kind", "from_account", "to_account", "amount").orderBy("requested_at", "request_id")
    gap = F.unix_micros(F.col("requested_at").cast("timestamp")) - F.unix_micros(F.lag("requested_at").over(alike).cast("timestamp"))
    first = F.when(F.coalesce(gap > window * 1_000_000, F.lit(True)), F.col("request_id"))
    payment = Window.partitionBy("kind", "from_account", "to_account", "amount", "first_request_id").orderBy("requested_at", "request_id")
    before = payment.rowsBetween(Window.unboundedPreceding, -1)
    return (normalize_requests(requests).join(outcomes.select("request_id", "accepted"), "request_id")
            .withColumn("_first", first).withColumn("first_request_id", F.last("_first", ignorenulls=True).over(alike))
            .withColumn("attempt", F.row_number().over(payment))
            .withColumn("paid_again", F.col("accepted") & F.coalesce(F.max("accepted").over(before), F.lit(False)))
            .filter("attempt > 1").select("request_id", "first_request_id", "attempt", "paid_again"))
