"""Bulk changes expressed as functions from old tables to new tables."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.ordering import sequence_numbers


def update_where(df: DataFrame, where: Column, assignments: dict[str, Column]) -> DataFrame:
    """Multi-column ``UPDATE … SET … WHERE``; right-hand sides see the old values."""
    return df.select(*[
        F.when(where, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments
        else F.col(c) for c in df.columns])


def line_amounts(lines: DataFrame, group: str = "order_id") -> DataFrame:
    """Sum of quantity × unit price per group, skipping lines where either is null."""
    amount = F.col("quantity") * F.col("unit_price")
    return lines.groupBy(group).agg(F.sum(amount).alias("line_total"))


def update_from_aggregate(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Set each order's total to the sum of its lines (null when none) and confirm it."""
    sums = line_amounts(lines)
    return (orders.join(sums, "order_id", "left")
            .withColumn("total", F.col("line_total"))
            .withColumn("status", F.lit("CONFIRMADO"))
            .drop("line_total"))


def assign_keys(rows: DataFrame, order: list[Column], existing_max: int = 0,
                out: str = "surrogate_key") -> DataFrame:
    """Dense increasing surrogate keys after ``existing_max``, in a global order."""
    return sequence_numbers(rows, order, out, start=existing_max + 1)


def affected_rows(changes: DataFrame, change_key: str, target: DataFrame,
                  on: tuple[str, str]) -> DataFrame:
    """Rows each change would touch (``ROW_COUNT``) and whether it touches none."""
    left, right = on
    hits = target.groupBy(F.col(right).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    return (changes.join(hits, changes[left] == hits["_k"], "left")
            .select(change_key, F.coalesce("_n", F.lit(0)).cast("long").alias("affected"))
            .withColumn("unmatched", F.col("affected") == 0))


def _undone_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For marks in order of group and time: where each rollback's savepoint stands, and the rollback."""
    group, standing = None, []
    for marks in batches:
        rows, starts = [], []
        for at, (key, seq, sets, name) in enumerate(zip(marks["_key"], marks["_seq"], marks["_sets"], marks["_name"])):
            if key != group:
                group, standing = key, []
            if sets:
                standing.append((name, seq))
            elif any(n == name for n, _ in standing):
                while standing[-1][0] != name:
                    standing.pop()
                rows.append(at)
                starts.append(standing[-1][1])
        found = marks.iloc[rows].rename(columns={"_seq": "_to"}).drop(columns=["_key", "_sets", "_name"])
        yield found.assign(_from=pd.Series(starts, index=found.index, dtype="int64"))


def surviving_changes(log: DataFrame, group: list[str], seq: str = "seq", kind: str = "kind",
                      name: str = "name") -> DataFrame:
    """The CHANGE rows of a transaction log that survive its rollbacks.

    ``kind`` is CHANGE, SAVEPOINT (named by ``name``), ROLLBACK_TO (a savepoint
    name) or ROLLBACK (the whole group). A ROLLBACK_TO undoes the changes after
    the latest savepoint of that name that still stands in its group, and removes
    the savepoints set after it; changes before it and after the rollback stay.
    A rollback to a name that no longer stands does nothing. A group with a
    ROLLBACK keeps nothing.

    Both steps are sweeps over each group in ``seq`` order: one over the marks
    alone keeps the savepoints that stand and finds each rollback's start, and a
    running count of open undo ranges marks the changes inside one; no pair of
    rows is ever joined by a range condition.
    """
    k, s = F.col(kind), F.col(seq)
    marks = log.filter(k.isin("SAVEPOINT", "ROLLBACK_TO")).select(*group, seq, kind, name)
    key = F.to_json(F.struct(*group), {"ignoreNullFields": "false"})
    ordered = (marks.select(*group, s.cast("long").alias("_seq"), (k == "SAVEPOINT").alias("_sets"),
                            F.col(name).alias("_name"), key.alias("_key"))
               .repartition("_key").sortWithinPartitions("_key", "_seq"))
    kept_fields = [f for f in ordered.schema.fields if f.name in group]
    ranges = ordered.mapInPandas(_undone_ranges, T.StructType(
        [*kept_fields, T.StructField("_from", T.LongType()), T.StructField("_to", T.LongType())]))
    # Sweep events: +1 where a range opens (just after its savepoint), -1 where it closes.
    events = (ranges.select(*group, F.col("_from").alias("_at"), F.lit(1).alias("_d"))
              .unionByName(ranges.select(*group, F.col("_to").alias("_at"), F.lit(-1).alias("_d"))))
    changes = log.filter(k == "CHANGE")
    rows = changes.select(*group, s.alias("_at"), F.lit(0).alias("_d"),
                          F.struct(*changes.columns).alias("_row"))
    swept = rows.unionByName(
        events.withColumn("_row", F.lit(None).cast(rows.schema["_row"].dataType)))
    by_group = Window.partitionBy(*group).orderBy("_at", F.col("_d").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    open_ranges = F.sum("_d").over(by_group)
    kept = (swept.withColumn("_open", open_ranges)
            .filter((F.col("_d") == 0) & (F.col("_open") == 0))
            .select("_row.*"))
    whole = log.filter(k == "ROLLBACK").select(*group).distinct()
    return kept.join(whole, group, "left_anti").select(*changes.columns)
