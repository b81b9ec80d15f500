"""Steps that several corpus operators share: staged tables, running totals and linked groups."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import new_run_dir
from tessera.sources.tables import delete_path

#: Rows that one task numbers at a time in running_total.
ROWS_PER_BUCKET = 200_000
#: Whether Spark removes a job's shuffle files as soon as the job is done.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def staged(df: DataFrame, label: str, *spent: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps then start from files that survive lost executors, and a table
    that is used several times is computed once. The shuffle files of the write go with it, and so
    do the tables in ``spent``: earlier results of this function that no later step reads.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, 'llm')}/{label}"
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    for table in spent:
        delete_path(spark, _FOLDERS.pop(table))
    result = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[result] = path
    return result


def running_total(df: DataFrame, keys: list[str], order: list[str], value: str, into: str,
                  rows: int) -> DataFrame:
    """Add ``into``: the sum of ``value`` over the rows before this one within ``keys``.

    The order inside a key is by a hash bucket of the first column of ``order`` and then
    by ``order`` itself, so a key of any size spreads over tasks: rows are summed inside each
    bucket, and only one row per bucket meets the others of its key. ``rows`` is
    the number of rows in ``df``. Keys may be null.
    """
    buckets = max(1, -(-rows // ROWS_PER_BUCKET))
    df = df.withColumn("_bucket", F.pmod(F.xxhash64(order[0]), F.lit(buckets)).cast("int"))
    before = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    inside = df.withColumn(into, F.sum(value).over(before) - F.col(value))
    if buckets == 1:
        return inside.drop("_bucket")
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    starts = (df.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_sum"))
              .select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_bucket").alias("_at"),
                      (F.sum("_sum").over(earlier) - F.col("_sum")).alias("_start")))
    same = F.col("_bucket") == F.col("_at")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return (inside.join(starts, same)
            .withColumn(into, F.col(into) + F.col("_start"))
            .drop("_bucket", "_at", "_start", *[f"_{k}" for k in keys]))


def linked_groups(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b): columns node and component_id, its smallest node.

    Alternates two contractions until nothing changes: every node's larger
    neighbours are tied to the smallest node it knows, then its smaller ones are.
    Both keep components whole and are joins with a grouped minimum, so a node
    with very many links is aggregated before it is shuffled. Nodes without a link
    are not returned.
    """
    edges = staged(links.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "edges")
    state = _fingerprint(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        spread = (both.where("b > a").join(least, "a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = spread.groupBy("a").agg(F.min("b").alias("low"))
        tied = spread.join(low, "a")
        edges = staged(tied.select(F.greatest("b", "low").alias("a"), F.least("b", "low").alias("b"))
                       .union(low.select("a", F.col("low").alias("b")))
                       .where("a != b").distinct(), "edges", edges)
        last, state = state, _fingerprint(edges)
        if last == state:
            break
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
    return members.union(edges.select("b", "b").distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and an order-free hash of all rows: equal when the edges are."""
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
    return tuple(row)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def held_out(doc_id: str):
    """Whether a document is kept back from learning: a third of all, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))
