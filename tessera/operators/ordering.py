"""Global order without a single-partition window.

An unpartitioned window sorts every row in one task. Instead, rows are range
partitioned on the sort key, each partition keeps a running sum while it is
streamed in order, and each partition's offset comes from the totals of the
partitions before it (a table with one row per partition).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PID, _W, _CUM = "_part", "_weight", "_cum"


def _running_sum(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    carried: dict[int, int] = {}
    for pdf in batches:
        if pdf.empty:
            yield pdf.assign(**{_CUM: pd.Series([], dtype="int64")})
            continue
        pid = int(pdf[_PID].iloc[0])
        start = carried.get(pid, 0)
        cum = pdf[_W].astype("int64").cumsum() + start
        carried[pid] = int(cum.iloc[-1])
        yield pdf.assign(**{_CUM: cum})


def prefix_sums(df: DataFrame, order: Sequence[Column], weight: Column, out: str,
                partitions: int | None = None) -> DataFrame:
    """Add ``out``, the inclusive running sum of ``weight`` in the global ``order``.

    ``order`` must be a total order (add a unique last key), so the result is
    deterministic. The partial result is checkpointed so the offsets and the
    local sums come from one evaluation.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = (df.withColumn(_W, weight.cast("long"))
              .repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn(_PID, F.spark_partition_id()))
    schema = T.StructType(staged.schema.fields + [T.StructField(_CUM, T.LongType())])
    local = staged.mapInPandas(_running_sum, schema).checkpoint()
    totals = local.groupBy(_PID).agg(F.sum(_W).alias("_total"))
    offsets = totals.select(
        _PID,
        F.coalesce(F.sum("_total").over(Window.orderBy(_PID).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    # One row per range partition: a bounded broadcast.
    return (local.join(F.broadcast(offsets), _PID)
            .withColumn(out, F.col(_CUM) + F.col("_offset"))
            .drop(_PID, _W, _CUM, "_offset"))


def sequence_numbers(df: DataFrame, order: Sequence[Column], out: str, start: int = 1,
                     partitions: int | None = None) -> DataFrame:
    """Dense row numbers ``start, start+1, …`` in a global total ``order``.

    Counting needs no running sum: after the range shuffle and the sort, a
    row's ``monotonically_increasing_id`` is its partition id shifted left by
    33 bits plus its index within the partition, so the whole pass stays in
    the JVM. The numbered partitions are checkpointed so ids and per-partition
    totals come from one evaluation.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    local = (df.repartitionByRange(n, *order)
             .sortWithinPartitions(*order)
             .withColumn(_PID, F.spark_partition_id())
             .withColumn(_CUM, F.monotonically_increasing_id()
                         - F.shiftleft(F.col(_PID).cast("long"), 33))
             .checkpoint())
    totals = local.groupBy(_PID).agg(F.count(F.lit(1)).alias("_total"))
    offsets = totals.select(
        _PID,
        F.coalesce(F.sum("_total").over(Window.orderBy(_PID).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    # One row per range partition: a bounded broadcast.
    return (local.join(F.broadcast(offsets), _PID)
            .withColumn(out, F.col(_CUM) + F.col("_offset") + F.lit(start))
            .drop(_PID, _CUM, "_offset"))


def global_rank(df: DataFrame, value: str, out: str, descending: bool = True,
                partitions: int | None = None) -> DataFrame:
    """SQL ``RANK()`` over ``value``: 1 + the number of rows strictly before it.

    Ties are collapsed first (a map-side combined count per value), so a value
    shared by many rows costs one row in the ordered pass. The distinct values
    are range partitioned; equal values share a range, so a value's rank is
    its running count within the range plus the sizes of the ranges before it.
    Everything runs as JVM window and aggregate operators.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.col(value).desc() if descending else F.col(value).asc()
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    local = (counts.repartitionByRange(n, key)
             .withColumn(_PID, F.spark_partition_id())
             .checkpoint())
    running = Window.partitionBy(_PID).orderBy(key).rowsBetween(Window.unboundedPreceding,
                                                                  Window.currentRow)
    totals = local.groupBy(_PID).agg(F.sum("_n").alias("_total"))
    offsets = totals.select(
        _PID,
        F.coalesce(F.sum("_total").over(Window.orderBy(_PID).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    # One row per range partition: a bounded broadcast.
    ranks = (local.withColumn("_incl", F.sum("_n").over(running))
             .join(F.broadcast(offsets), _PID)
             .select(value, (F.col("_incl") - F.col("_n") + F.col("_offset") + 1).alias(out)))
    return df.join(ranks, value)
