import datetime as dt
import random
from collections import Counter

import pytest

from tessera.operators.rate_limit import replay_limit
from tessera.plans import access

DAY = dt.timedelta(hours=24)


def one_by_one(rows, limit, window):
    """Every user's requests judged in turn against all that passed before."""
    passed, out = {}, Counter()
    for user, at, number in sorted(r for r in rows if None not in r):
        before = passed.setdefault(user, [])
        allowed = sum(t > at - window for t in before) < limit
        if allowed:
            before.append(at)
        out[number, user, allowed] += 1
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_judging_one_by_one(spark, data_root, scale):
    events = spark.read.parquet(f"{data_root}/{scale}/events.parquet")
    rows = [tuple(r) for r in events.select("user_id", "ts", "event_id").collect()]
    for limit, hours in ((5, 24), (1, 36)):
        got = Counter(map(tuple, access.rate_limit_replay(spark, f"{data_root}/{scale}", limit, hours).collect()))
        assert got == one_by_one(rows, limit, dt.timedelta(hours=hours))
        assert {allowed for *_, allowed in got} == {True, False}


@pytest.mark.parametrize("gap", [60, 7_000, 40_000])
def test_one_very_active_user_over_many_chunks(spark, gap):
    """Made-up requests: one user with most rows, repeated rows, and requests exactly one window apart."""
    draw, start = random.Random(gap), dt.datetime(2024, 3, 30)
    rows = [(7, start + dt.timedelta(seconds=draw.randrange(gap * 900)), n) for n in range(900)]
    rows += [(draw.randrange(12), start + dt.timedelta(seconds=draw.randrange(gap * 900)), n) for n in range(900, 1100)]
    rows += [(20, start + DAY * n, 2000 + n) for n in range(5)] + [(21, start, 3000)] * 90 + [(None, start, 1), (3, None, 2)]
    requests = spark.createDataFrame(rows, "who long, at timestamp_ntz, id long")
    got = replay_limit(requests, "who", "at", "id", limit=3, chunk_rows=40).collect()
    assert Counter((r.id, r.who, r.allowed) for r in got) == one_by_one(rows, 3, DAY)


def test_no_requests(spark):
    empty = spark.createDataFrame([], "who long, at timestamp_ntz, id long")
    assert replay_limit(empty, "who", "at", "id").collect() == []
