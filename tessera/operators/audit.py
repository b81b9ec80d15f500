"""Audit trail: change capture as JSON images, snapshot diffs and log searches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.access import record_id


# JSON images: every column, nulls kept, timestamps as ISO text with microseconds.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
                "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "ignoreNullFields": "false"}


def image(columns: list[str]) -> Column:
    """The row as a JSON object of the given columns."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), JSON_OPTIONS)


def _same(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def capture_changes(before: DataFrame, after: DataFrame, key: str, table: str,
                    actor: Column | None = None) -> DataFrame:
    """Audit rows turning ``before`` into ``after`` (both keyed by ``key``).

    INSERT for keys only after, DELETE for keys only before, UPDATE when any
    column differs; rows equal in every column give nothing.
    """
    cols = before.columns
    b = before.select(F.col(key).alias("_k"), F.struct(*cols).alias("_b"))
    a = after.select(F.col(key).alias("_k"), F.struct(*cols).alias("_a"))
    j = b.join(a, "_k", "full")
    op = (F.when(F.col("_b").isNull(), "INSERT").when(F.col("_a").isNull(), "DELETE")
          .otherwise("UPDATE"))
    return (j.filter(~_same("_b", "_a"))
            .select(F.lit(table).alias("table_name"), op.alias("operation"),
                    F.col("_k").alias(key),
                    (actor if actor is not None else F.lit(None).cast("bigint")).alias("user_id"),
                    F.to_json("_b", JSON_OPTIONS).alias("old_values"),
                    F.to_json("_a", JSON_OPTIONS).alias("new_values")))


def capture_edits(rows: DataFrame, key: str, table: str, edits: dict[str, Column],
                  deleted: Column) -> DataFrame:
    """Audit rows of a change that depends on each row alone: ``edits`` by column, or a deletion.

    Both images come from one projection, so nothing is shuffled. Rows that an edit leaves
    equal give nothing.
    """
    gone = F.coalesce(deleted, F.lit(False))
    both = rows.select(F.col(key).alias("_k"), gone.alias("_gone"), F.struct(*rows.columns).alias("_b"),
                       F.struct(*[edits.get(c, F.col(c)).alias(c) for c in rows.columns]).alias("_a"))
    return (both.filter(F.col("_gone") | ~_same("_b", "_a"))
            .select(F.lit(table).alias("table_name"), F.when(F.col("_gone"), "DELETE").otherwise("UPDATE").alias("operation"),
                    F.col("_k").alias(key), F.lit(None).cast("bigint").alias("user_id"),
                    F.to_json("_b", JSON_OPTIONS).alias("old_values"),
                    F.when(~F.col("_gone"), F.to_json("_a", JSON_OPTIONS)).alias("new_values")))


def inserts(rows: DataFrame, key: str, table: str, actor: Column | None = None) -> DataFrame:
    """INSERT audit rows for new ``rows``: no old image, the row as the new one."""
    return rows.select(F.lit(table).alias("table_name"), F.lit("INSERT").alias("operation"),
                       F.col(key).alias(key),
                       (actor if actor is not None else F.lit(None).cast("bigint")).alias("user_id"),
                       F.lit(None).cast("string").alias("old_values"),
                       image(rows.columns).alias("new_values"))


def append_run(rows: DataFrame, path: str, run: str) -> None:
    """Append the changes of the job run named ``run`` to the log at ``path``.

    Running it again replaces its own entries, so nothing is logged twice. The same
    change made by another run is another entry.
    """
    rows.write.mode("overwrite").parquet(f"{path}/run={run}")


def newest_first(log: DataFrame) -> list[Column]:
    return [F.col("logged_at").desc(), F.col("audit_id").desc()]


def top_k(log: DataFrame, k: int) -> DataFrame:
    """The first ``k`` rows newest first, numbered from 1.

    ``orderBy().limit(k)`` runs as a per-partition top-k merged once, so only
    k rows per partition ever move; numbering then touches k rows.
    """
    top = log.orderBy(*newest_first(log)).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*newest_first(log)))
                          .cast("int"))


def top_k_per(log: DataFrame, group: str, k: int) -> DataFrame:
    """The first ``k`` rows of each ``group`` newest first, numbered from 1.

    A ``row_number() <= k`` filter lets Spark insert a per-partition group
    limit before the shuffle, so a hot group sends at most k rows per task.
    """
    w = Window.partitionBy(group).orderBy(*newest_first(log))
    return log.withColumn("position", F.row_number().over(w).cast("int")).filter(
        F.col("position") <= k)


def search(log: DataFrame, table_name: str | None, user_id: int | None, k: int) -> DataFrame:
    if table_name:
        log = log.filter(F.col("table_name") == table_name)
    if user_id is not None:
        log = log.filter(F.col("user_id") == user_id)
    return top_k(log, k)


def entity_rows(log: DataFrame, table_name: str, ids: list[int]) -> DataFrame:
    """Rows of ``table_name`` whose old or new image has an integer id in ``ids``."""
    old_id, new_id = record_id("old_values"), record_id("new_values")
    hit = F.coalesce(new_id.isin(*ids), F.lit(False)) | F.coalesce(old_id.isin(*ids), F.lit(False))
    return (log.filter((F.col("table_name") == table_name) & hit)
            .withColumn("record_id", F.when(F.coalesce(new_id.isin(*ids), F.lit(False)), new_id)
                        .otherwise(old_id)))


def change_counts(log: DataFrame) -> DataFrame:
    return log.groupBy("table_name").agg(
        F.count_if(F.col("operation") == "INSERT").alias("inserts"),
        F.count_if(F.col("operation") == "UPDATE").alias("updates"),
        F.count_if(F.col("operation") == "DELETE").alias("deletes"))


def versions(log: DataFrame, table_name: str, fields: list[str]) -> DataFrame:
    """Version history of a table's records: record_id, version, audit_id, ``fields``, valid_from, valid_to.

    Every entry with a new image is a version, numbered from 1 per record. It is in force until the
    record's next entry, which may be a deletion. Entries without an integer id are skipped.
    """
    by_time = Window.partitionBy("record_id").orderBy("logged_at", "audit_id")
    key = F.when(F.col("new_values").isNull(), record_id("old_values")).otherwise(record_id("new_values"))
    entries = (log.filter(F.col("table_name") == table_name)
               .select("audit_id", "logged_at", key.alias("record_id"), F.col("new_values").isNotNull().alias("_kept"),
                       *[F.get_json_object("new_values", f"$.{f}").alias(f) for f in fields])
               .filter(F.col("record_id").isNotNull()))
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (entries.withColumn("version", F.count_if("_kept").over(so_far).cast("int"))
            .withColumn("valid_to", F.lead("logged_at").over(by_time))
            .filter("_kept")
            .select("record_id", "version", "audit_id", *fields, F.col("logged_at").alias("valid_from"), "valid_to"))
