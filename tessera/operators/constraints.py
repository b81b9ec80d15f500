"""Constraints as data-quality operators: rule checks, keys, references, whole-group acceptance.

Instead of raising at the first bad row, each operator returns the rows that
break a rule (or accepted and rejected sets), so a whole table is judged in one job.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def broken_rules(df: DataFrame, key: str, rules: dict[str, Column]) -> DataFrame:
    """One row per (key, rule) where ``rules[rule]`` is true; null counts as passing."""
    flags = F.array_compact(F.array(*[F.when(v, F.lit(name)) for name, v in rules.items()]))
    return df.select(key, F.explode(flags).alias("rule"))


def with_reasons(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Add ``reasons``: the names of the rules each row breaks (empty when none)."""
    return df.withColumn("reasons", F.array_compact(
        F.array(*[F.when(v, F.lit(name)) for name, v in rules.items()])))


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys held by more than one row, with the row count and whether all rows are equal."""
    row = F.struct(*[F.col(c) for c in df.columns])
    return (df.groupBy(key)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min(row).eqNullSafe(F.max(row)).alias("identical"))
            .filter(F.col("copies") > 1))


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-null ``fk`` names no parent; a null reference passes."""
    return (child.filter(F.col(fk).isNotNull())
            .join(parent.select(F.col(pk).alias(fk)).distinct(), fk, "left_anti"))


def delete_cascade(parent: DataFrame, pk: str, doomed: Column, child: DataFrame,
                   fk: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Remove parents matching ``doomed`` and every child row that refers to them.

    Returns (kept parents, kept children, deleted parent keys, deleted child rows).
    """
    gone = parent.filter(doomed).select(pk).distinct()
    kept_parent = parent.join(gone, pk, "left_anti")
    gone_child = child.join(gone.withColumnRenamed(pk, fk), fk, "left_semi")
    kept_child = child.join(gone.withColumnRenamed(pk, fk), fk, "left_anti")
    return kept_parent, kept_child, gone, gone_child


def delete_restrict(parent: DataFrame, pk: str, requested: Column, child: DataFrame,
                    fk: str) -> tuple[DataFrame, DataFrame]:
    """Remove requested parents unless a child still refers to them.

    Returns (kept parents, one row per request with ``deleted``).
    """
    refs = child.select(F.col(fk).alias(pk)).distinct().withColumn("_ref", F.lit(True))
    req = parent.filter(requested).select(pk).distinct()
    decided = (req.join(refs, pk, "left")
               .select(pk, F.col("_ref").isNull().alias("deleted")))
    kept = parent.join(decided.filter("deleted").select(pk), pk, "left_anti")
    return kept, decided


class Reference(NamedTuple):
    """Column ``column`` of table ``child`` names a key of table ``parent``."""

    child: str
    column: str
    parent: str
    cascades: bool     # a deleted parent takes the row with it; otherwise the row refuses the deletion


class Deletion(NamedTuple):
    decided: DataFrame               # root, deleted
    kept: dict[str, DataFrame]       # every table without the deleted rows


def delete_over_references(tables: dict[str, DataFrame], keys: dict[str, str], references: list[Reference],
                           start: str, roots: DataFrame) -> Deletion:
    """Delete rows of table ``start`` (``roots``: one column, their keys) with all that refers to them.

    Each root is decided on its own. The rows that its deletion would take are followed from table to
    table, and one row that refuses, however deep, keeps the root and everything below
    it. ``keys`` names each table's key. A row that several roots would take goes with any that is deleted.
    The references must not form a circle.
    """
    reached = {start: [roots.select(F.col(roots.columns[0]).alias("root"), F.col(roots.columns[0]).alias("key")).distinct()]}
    refused, open_references = [], list(references)
    while open_references:
        # A table's rows are known once every cascade into it has been followed.
        ready = [r for r in open_references if not any(r.parent == other.child and other.cascades for other in open_references)]
        if not ready:
            raise ValueError("the references form a circle")
        for ref in ready:
            open_references.remove(ref)
            for rows in reached.get(ref.parent, []):
                hits = tables[ref.child].join(rows, F.col(ref.column) == F.col("key"))
                if ref.cascades:
                    reached.setdefault(ref.child, []).append(hits.select("root", F.col(keys[ref.child]).alias("_key")).withColumnRenamed("_key", "key"))
                else:
                    refused.append(hits.select("root"))
    decided = reached[start][0].select("root").withColumn("deleted", F.lit(True))
    for no in refused:
        decided = (decided.join(no.distinct().withColumn("_no", F.lit(True)), "root", "left")
                   .withColumn("deleted", F.col("deleted") & F.col("_no").isNull()).drop("_no"))
    decided = decided.checkpoint()
    kept = dict(tables)
    for name, parts in reached.items():
        for rows in parts:
            gone = rows.join(decided.filter("deleted"), "root", "left_semi").select(F.col("key").alias(keys[name])).distinct()
            kept[name] = kept[name].join(gone, keys[name], "left_anti").select(*tables[name].columns)
    return Deletion(decided, kept)


def judge_groups(rows: DataFrame, group: str, bad: Column) -> DataFrame:
    """Per group: its row count, bad rows and whether it is accepted (no bad row)."""
    return (rows.groupBy(group)
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(bad).alias("bad_lines")))


def first_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The first row of each key in ``order`` (a map-side combined ``min_by``)."""
    cols = [c for c in df.columns if c != key]
    first = F.min_by(F.struct(*cols), F.struct(*order))
    return df.groupBy(key).agg(first.alias("_r")).select(key, "_r.*").select(*df.columns)


def insert_if_absent(target: DataFrame, batch: DataFrame, key: str,
                     order: list[str]) -> DataFrame:
    """``INSERT … ON CONFLICT DO NOTHING``: stored rows win, then the batch's first row."""
    fresh = first_per_key(batch.select(*target.columns), key, order)
    return target.unionByName(fresh.join(target.select(key), key, "left_anti"))
