"""Audit images emitted as keyed rows arrive on a stream.

The log itself tells which image of a key came last. The first arrival of a
key gives an INSERT with its image; a later arrival whose image differs gives an
UPDATE with both images; an exact repeat gives nothing. The log is stored by ranges of the key, and
a batch reads only the ranges it touches, so its work does not grow with the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.audit import image


#: Keys in one range of the stored log.
RANGE = 1 << 16


def log_schema(key: str) -> str:
    return f"{key} long, operation string, old_values string, new_values string, arrived timestamp_ntz, batch long, range long"


def range_of(key: str) -> Column:
    return F.coalesce(F.floor(F.col(key) / RANGE), F.lit(-1)).cast("long")


def touched(log: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """The part of ``log`` in the key ranges of ``rows``; the others' files are not opened."""
    # One number per range that the batch touches.
    ranges = [r[0] for r in rows.select(range_of(key)).distinct().collect()]
    return log.filter(F.col("range").isin(ranges))


def changes(rows: DataFrame, logged: DataFrame | None, key: str, order: str) -> DataFrame:
    """Log entries for ``rows``, in ``order`` per key, after the entries already ``logged``."""
    arrived = rows.select(key, F.col(order).cast("timestamp_ntz").alias("arrived"), image(rows.columns).alias("new_values"))
    images = arrived.withColumn("fresh", F.lit(True))
    if logged is not None:
        keys = arrived.select(F.col(key).alias("_key")).distinct()
        last = (logged.join(keys, F.col(key).eqNullSafe(F.col("_key")), "left_semi").groupBy(key)
                .agg(F.max_by("new_values", F.struct("batch", "arrived", "new_values")).alias("new_values")))
        images = images.unionByName(last.withColumn("fresh", F.lit(False)), allowMissingColumns=True)
    before = F.lag("new_values").over(Window.partitionBy(key).orderBy("fresh", "arrived", "new_values"))
    return (images.withColumn("old_values", before)
            .filter(F.col("fresh") & ~F.col("new_values").eqNullSafe(F.col("old_values")))
            .select(key, F.when(F.col("old_values").isNull(), "INSERT").otherwise("UPDATE").alias("operation"),
                    "old_values", "new_values", "arrived"))


def append_changes(folder: str, key: str, order: str):
    """A batch sink that logs changes; a batch that is repeated after a stop replaces itself."""
    def append(rows: DataFrame, batch: int) -> None:
        logged = None
        if batch:
            log = rows.sparkSession.read.schema(log_schema(key)).parquet(folder)
            logged = touched(log.filter(F.col("batch") < batch), rows, key)
        (changes(rows, logged, key, order).withColumn("range", range_of(key)).repartition("range")
         .write.mode("overwrite").partitionBy("range").parquet(f"{folder}/batch={batch}"))
    return append
