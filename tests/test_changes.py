"""Rollbacks to savepoints and folds that refuse many legs, on made-up logs."""

import numpy as np

from tessera.operators.changes import surviving_changes


def test_a_rollback_removes_later_savepoints(spark):
    steps = [("SAVEPOINT", "s"), ("CHANGE", None), ("SAVEPOINT", "t"), ("SAVEPOINT", "s"), ("CHANGE", None),
             ("ROLLBACK_TO", "t"), ("CHANGE", None), ("ROLLBACK_TO", "s")]
    rows = [(g, n, kind, name) for g in ("a", None) for n, (kind, name) in enumerate(steps)]
    rows += [("b", 1, "CHANGE", None), ("b", 2, "ROLLBACK_TO", "never"), ("b", 3, "CHANGE", None)]
    log = spark.createDataFrame(rows, "grp string, seq long, kind string, name string")
    assert sorted((r.grp, r.seq) for r in surviving_changes(log, ["grp"]).where("grp is not null").collect()) == [("b", 1), ("b", 3)]


def test_a_rollback_ends_at_the_latest_savepoint_of_its_name(spark):
    # A made-up log: two savepoints of one name, a rollback to the later one,
    # a second group rolled back whole.
    rows = [("g", 1, "CHANGE", None), ("g", 2, "SAVEPOINT", "s"), ("g", 3, "CHANGE", None),
            ("g", 4, "SAVEPOINT", "s"), ("g", 5, "CHANGE", None), ("g", 6, "ROLLBACK_TO", "s"),
            ("g", 7, "CHANGE", None), ("h", 1, "CHANGE", None), ("h", 2, "ROLLBACK", None)]
    log = spark.createDataFrame(rows, "grp string, seq long, kind string, name string")
    got = sorted((r.grp, r.seq) for r in surviving_changes(log, ["grp"]).collect())
    assert got == [("g", 1), ("g", 3), ("g", 7)]
