"""Arriving orders routed into year/month partitions of a table, exactly once.

Copies of an order (same order_id) are dropped against every order seen so
far, so a copy arriving in a later batch, or after a restart, is not written
again, and a late order lands in the partition of its own ordered_at. The
dedup state holds one key per order; on a cluster it belongs in the RocksDB
state store so it lives on executor disks rather than JVM heaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def routed_orders(orders: DataFrame) -> DataFrame:
    """Orders with their partition columns, each order_id once across the whole stream."""
    return (orders.dropDuplicates(["order_id"])
            .withColumn("year", F.year("ordered_at"))
            .withColumn("month", F.month("ordered_at")))


def partition_counts(table: DataFrame) -> DataFrame:
    """Rows per (year, month) partition of a written table."""
    return (table.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.col("year").cast("int"), F.col("month").cast("int"), "rows"))
