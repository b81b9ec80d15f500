"""Transaction decisions kept up to date as branch votes arrive.

Spark's own state holds the votes of each transaction, so late votes count by
their own time and arrival order does not matter. Every batch appends the present
decision of the transactions whose votes it touched; the newest one counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import norm_upper
from tessera.operators.ledger import decision_of

DECISION_SCHEMA = "txn_id string, commits long, aborts long, decision string, batch long"


def live_decisions(votes: DataFrame, required: int = 2) -> DataFrame:
    """The decision of each transaction, from each branch's latest non-null vote.

    The state of a transaction grows with its distinct votes, of which there are few.
    """
    vote = F.struct("branch", "voted_at", "vote_id", norm_upper("vote").alias("vote"))
    cast = F.when(F.col("vote").isNotNull(), vote)
    held = votes.groupBy("txn_id").agg(F.collect_set(cast).alias("votes"))
    # A vote is its branch's latest if no other vote of the branch came after it.
    latest = F.filter("votes", lambda v: ~F.exists("votes", lambda w: w["branch"].eqNullSafe(v["branch"]) & (
        F.struct(w["voted_at"], w["vote_id"]) > F.struct(v["voted_at"], v["vote_id"]))))
    count = lambda value: F.size(F.filter("latest", lambda v: v["vote"] == value)).cast("long")
    return decision_of(held.withColumn("latest", latest).select("txn_id", count("COMMIT").alias("commits"), count("ABORT").alias("aborts")), required)


def store_decisions(folder: str):
    """A batch sink for decisions; a batch that is repeated after a stop replaces itself."""
    def store(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{folder}/batch={batch}")
    return store


def current_decisions(stored: DataFrame) -> DataFrame:
    """The newest decision of each transaction."""
    values = F.struct("commits", "aborts", "decision")
    return stored.groupBy("txn_id").agg(F.max_by(values, "batch").alias("_d")).select("txn_id", "_d.*")
