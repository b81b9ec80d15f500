"""Logged multi-step transactions with savepoints, run one after another against account balances.

A transaction touches several accounts. Each of them gets one leg holding the
steps that matter to its balance: its own changes, and the transaction's savepoints,
rollbacks and end. ``sequential.replay`` folds the legs per account in order, running
each leg's steps from the balance at that moment. A change that leaves too little is
refused there, and the transaction's other accounts learn at which step it failed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import norm_upper
from tessera.operators.sequential import CHUNK_LEGS, cents, replay, report
from tessera.sources.tables import stored

STEPS = "array<struct<step: int, action: string, savepoint: string, amount: long>>"


class Run:
    """One transaction in progress: its standing changes, its savepoints and whether it has failed."""

    def __init__(self):
        self.kept, self.marks = [], []
        self.failed = self.ended = self.committed = False

    def mark(self, action: str, savepoint: str | None) -> None:
        """Apply a step that changes no balance."""
        if action == "SAVEPOINT" and not self.failed:
            self.marks.append((savepoint, len(self.kept)))
        elif action == "ROLLBACK TO":
            standing = [at for at, (name, _) in enumerate(self.marks) if savepoint is not None and name == savepoint]
            if standing:
                del self.marks[standing[-1] + 1:]
                del self.kept[self.marks[-1][1]:]
            self.failed = not standing
        elif action == "FAIL":
            self.failed = True
        elif action in ("COMMIT", "ROLLBACK"):
            self.ended, self.committed = True, action == "COMMIT" and not self.failed


def _run_leg(steps: Iterable, balance: int, failures: set[int]) -> tuple[int, list[int]]:
    """What one account gains from a transaction, and the steps that its balance refuses.

    ``failures`` are the steps that other accounts refuse.
    """
    run, refused, standing = Run(), [], 0
    own = {s["step"] for s in steps if s["action"] == "CHANGE"}
    foreign = [{"step": at, "action": "FAIL", "savepoint": None} for at in failures - own]
    for step in sorted([*steps, *foreign], key=lambda s: s["step"]) if foreign else steps:
        if run.ended:
            break
        if step["action"] != "CHANGE":
            run.mark(step["action"], step["savepoint"])
            standing = sum(run.kept) if step["action"] == "ROLLBACK TO" else standing
        elif not run.failed:
            if balance + standing + step["amount"] < 0:
                refused.append(step["step"])
                run.failed = True
            else:
                run.kept.append(step["amount"])
                standing += step["amount"]
    return (standing if run.committed else 0), refused


def judge_transactions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold of ``sequential.replay``: run every leg from the balance that the legs before it left."""
    place, balance = None, 0
    for legs in batches:
        changes, moved, met = [], [], []
        for key, chunk, start, txn, script, known in zip(*(legs[c] for c in ("key", "chunk", "start", "unit", "script", "steps"))):
            if (key, chunk) != place:
                place, balance = (key, chunk), start
            known = set(known)
            gain, refused = _run_leg(script, balance, known)
            balance += gain
            moved.append(gain)
            met.append(bool(refused))
            before = known & {s["step"] for s in script if s["action"] == "CHANGE"} if known else known
            for turn, steps in ((1, set(refused) - before), (-1, before - set(refused))):
                changes += [(txn, key, step, turn) for step in steps]
        yield report(pd.DataFrame(changes, columns=["unit", "key", "step", "change"]), legs, np.array(moved), np.array(met))


def _replay_log(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Run each transaction over its whole log: one row for its end, one per change that stands."""
    txn, run = None, Run()

    def close():
        kept = run.kept if run.committed else []
        return [(txn, run.committed, None), *((txn, True, log_id) for log_id in kept)]

    for log in batches:
        rows = []
        for at, log_id, action, savepoint, refused in zip(log["txn_id"], log["log_id"], log["action"], log["savepoint"], log["refused"]):
            if at != txn:
                if txn is not None:
                    rows += close()
                txn, run = at, Run()
            if run.ended:
                continue
            if action != "CHANGE":
                run.mark(action, savepoint)
            elif refused:
                run.failed = True
            elif not run.failed:
                run.kept.append(log_id)
        yield pd.DataFrame(rows, columns=["txn_id", "committed", "log_id"]).astype({"log_id": "Int64"})
    if txn is not None:
        yield pd.DataFrame(close(), columns=["txn_id", "committed", "log_id"]).astype({"log_id": "Int64"})


class TransactionRun(NamedTuple):
    outcomes: DataFrame   # txn_id, committed, changes, net
    journal: DataFrame    # the changes that stand: txn_id, log_id, account_id, account_number, signed_amount, posted_at


def run_transactions(accounts: DataFrame, log: DataFrame, chunk_legs: int = CHUNK_LEGS) -> TransactionRun:
    """Run the transactions of ``log`` whole, in order of their first rows, serially exact.

    A change with a null amount or an unknown account fails its transaction, as does
    one that leaves a balance below zero. A failed transaction ignores changes and
    savepoints until a rollback to a standing savepoint undoes the failure. Only a COMMIT of an
    unfailed transaction keeps its changes. The first COMMIT or ROLLBACK ends it.
    A task holds the steps of one transaction at a time.
    """
    by_time = Window.partitionBy("txn_id").orderBy("logged_at", "log_id")
    known = accounts.select("account_number", "account_id", cents("balance").alias("opening"))
    steps = stored(log.withColumn("action", norm_upper("action"))
                   .withColumn("step", F.row_number().over(by_time))
                   .withColumn("began", F.min("logged_at").over(Window.partitionBy("txn_id")))
                   .withColumn("first", F.first("log_id").over(by_time))
                   .join(known, "account_number", "left")
                   .withColumn("bad", (F.col("action") == "CHANGE") & (F.col("amount").isNull() | F.col("account_id").isNull())), "steps")
    # A change that no balance could mend counts as a mark: every account of the transaction sees it.
    struct = F.struct("step", F.when(F.col("bad"), "FAIL").otherwise(F.col("action")).alias("action"), "savepoint",
                      cents("amount").alias("amount"))
    is_change = (F.col("action") == "CHANGE") & ~F.col("bad")
    # Dealt by transaction once: the lists are then built and joined where their steps are.
    dealt = steps.repartition("txn_id")
    marks = dealt.filter(~is_change).groupBy("txn_id").agg(F.collect_list(struct).alias("_marks"))
    own = (dealt.filter(is_change).groupBy("txn_id", "account_number", "began", "first", "opening")
           .agg(F.collect_list(struct).alias("_own")))
    script = F.array_sort(F.concat("_own", F.coalesce("_marks", F.array().cast(STEPS))))
    legs = own.join(marks, "txn_id", "left").select(
        F.col("txn_id").alias("unit"), F.col("account_number").alias("key"), F.col("began").alias("o1"), F.col("first").alias("o2"),
        F.lit(0).alias("o3"), "opening", script.alias("script"))
    refusals = replay(legs, judge_transactions, chunk_legs).refusals
    refused = refusals.select(F.col("unit").alias("txn_id"), "step", F.lit(True).alias("_refused"))
    ordered = (steps.join(refused, ["txn_id", "step"], "left")
               .select("txn_id", "step", "log_id", "action", "savepoint", (F.col("bad") | F.coalesce("_refused", F.lit(False))).alias("refused"))
               .repartition("txn_id").sortWithinPartitions("txn_id", "step"))
    ends = stored(ordered.mapInPandas(_replay_log, "txn_id long, committed boolean, log_id long"), "ends")
    journal = stored(steps.join(ends.filter("log_id IS NOT NULL").select("log_id"), "log_id", "left_semi")
                     .select("txn_id", "log_id", "account_id", "account_number", F.col("amount").alias("signed_amount"),
                             F.col("logged_at").alias("posted_at")), "kept")
    kept = journal.groupBy("txn_id").agg(F.count("*").alias("changes"), F.sum("signed_amount").alias("net"))
    outcomes = (ends.filter("log_id IS NULL").join(kept, "txn_id", "left")
                .select("txn_id", "committed", F.coalesce("changes", F.lit(0).cast("long")).alias("changes"),
                        F.coalesce("net", F.lit(0)).cast("decimal(25,2)").alias("net")))
    return TransactionRun(outcomes, journal)
