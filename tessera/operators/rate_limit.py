"""Replay of a sliding-window rate limit over past requests.

Whether a request passes depends on which earlier ones did, so a user's requests are judged in
order. All requests are cut into chunks of the order user, time, id. A chunk needs to know only
the last ``limit`` allowed times of the user whose requests it continues. Most chunks start or end
another user, so what they hand on follows from their own rows. Only chunks that lie
wholly within one very active user wait for the chunk before them. Of these, the ones that end before the
next request may pass are skipped unread, so the number of rounds depends on how many
requests the limit lets through, not on how many there were.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.tables import stored

#: Requests that one task judges at a time.
CHUNK_ROWS = 1_000_000


def admit(times: np.ndarray, earlier: Iterable[int], limit: int, span: int) -> tuple[list[int], list[int]]:
    """Positions of the allowed requests among one user's ordered ``times``, and the last ``limit`` allowed times.

    ``earlier`` holds the last allowed times before these. A full window jumps straight to the first
    request after its oldest entry has run out.
    """
    recent, passed, at = deque(earlier, maxlen=limit), [], 0
    while at < len(times):
        if len(recent) == limit and times[at] < recent[0] + span:
            at += int(np.searchsorted(times[at:], recent[0] + span))
            continue
        recent.append(int(times[at]))
        passed.append(at)
        at += 1
    return passed, list(recent)


def _by_user(rows: pd.DataFrame) -> Iterator[tuple[int, int, np.ndarray]]:
    """First row, last row + 1 and times in microseconds of each user in ordered rows."""
    users = rows["user"].to_numpy()
    times = rows["at"].to_numpy().astype("datetime64[us]").astype("int64")
    cuts = [0, *(np.flatnonzero(users[1:] != users[:-1]) + 1).tolist(), len(users)]
    for low, high in zip(cuts, cuts[1:]):
        yield low, high, times[low:high]


def _starts(chunks: DataFrame, limit: int, span: int) -> dict[int, list[int]]:
    """The allowed times that each chunk starts from; chunks that start a user are left out.

    The driver holds one row of at most ``limit`` times per chunk.
    """
    def ends(starts: dict[int, list[int]]):
        def last_user(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["user", "at"], kind="stable")
            chunk, (low, _, times) = int(rows["chunk"].iloc[0]), list(_by_user(rows))[-1]
            state = admit(times, starts.get(chunk, []) if low == 0 else [], limit, span)[1]
            return pd.DataFrame({"chunk": [chunk], "first": rows["user"].iloc[:1].tolist(), "last": rows["user"].iloc[-1:].tolist(),
                                 "until": [int(times[-1])], "state": [state]})
        return last_user

    shape = "chunk int, first long, last long, until long, state array<long>"
    rows = chunks.select("chunk", "user", "at")
    found = sorted(rows.groupBy("chunk").applyInPandas(ends({}), shape).collect())
    follows = {b.chunk: a.chunk for a, b in zip(found, found[1:]) if a.last == b.first}
    # A chunk's end is known at once unless it continues a user who fills it.
    known = {r.chunk: r.state for r in found if r.chunk not in follows or r.first != r.last}
    starts: dict[int, list[int]] = {}
    while len(starts) < len(follows):
        wanted = {}
        for r in found:
            if r.chunk in follows and r.chunk not in starts and follows[r.chunk] in known:
                starts[r.chunk] = state = known[follows[r.chunk]]
                if r.chunk in known:
                    continue
                if len(state) == limit and r.until < state[0] + span:
                    known[r.chunk] = state
                else:
                    wanted[r.chunk] = state
        if wanted:
            some = rows.where(F.col("chunk").isin(list(wanted)))
            known |= {r.chunk: r.state for r in some.groupBy("chunk").applyInPandas(ends(wanted), shape).collect()}
    return starts


def replay_limit(requests: DataFrame, user: str, at: str, request_id: str, limit: int = 5, hours: float = 24,
                 chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Whether a limit of ``limit`` requests per user within ``hours`` would have allowed each request.

    A user's requests are judged by time, then id. One passes if fewer than ``limit`` of those that
    passed before are less than ``hours`` old; refused ones don't count. Requests without
    user or time are left out. Returns the id, the user and ``allowed`` of every other row, repeated rows included.
    """
    if limit < 1:
        raise ValueError("limit must be at least 1")
    span = round(hours * 3_600_000_000)
    spark = requests.sparkSession
    known = requests.where(F.col(user).isNotNull() & F.col(at).isNotNull()).select(
        F.col(user).cast("long").alias("user"), F.col(at).cast("timestamp_ntz").alias("at"), F.col(request_id).alias("id"))
    count = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-known.count() // chunk_rows))
    # The row number lets even equal rows spread over chunks.
    order = ["user", "at", "id", "row"]
    chunks = stored(known.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(count, *order)
                    .withColumn("chunk", F.spark_partition_id()), "chunks")
    starts = _starts(chunks, limit, span)

    def judge(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(order)
        allowed, start = np.zeros(len(rows), dtype=bool), starts.get(int(rows["chunk"].iloc[0]), [])
        for low, _, times in _by_user(rows):
            allowed[[low + p for p in admit(times, start if low == 0 else [], limit, span)[0]]] = True
        return pd.DataFrame({request_id: rows["id"], user: rows["user"], "allowed": allowed})

    kind = requests.schema[request_id].dataType.simpleString()
    return chunks.groupBy("chunk").applyInPandas(judge, f"`{request_id}` {kind}, `{user}` long, allowed boolean")
