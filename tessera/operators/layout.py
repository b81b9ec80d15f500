"""Partitioned table layout, pruned reads and table upkeep for order facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import owns
from tessera.sources.tables import delete_path


def with_year_month(df: DataFrame, ts_col: str = "ordered_at") -> DataFrame:
    return df.withColumns({"year": F.year(ts_col).cast("int"),
                           "month": F.month(ts_col).cast("int")})


def bucket_of(key, n: int) -> F.Column:
    """Hash bucket 0..n-1 of a key; a null key goes to bucket 0.

    A lookup must hash a literal of the key's own type to find the same bucket.
    """
    col = F.col(key) if isinstance(key, str) else key
    return F.when(col.isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(col), F.lit(n))).cast("int")


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str]) -> str:
    """Write ``df`` partitioned by ``partition_cols``; rerunning rewrites the same partitions.

    The rebalance hint lets adaptive execution split a large partition value
    over several tasks (and files) and merge small ones.
    """
    (df.hint("rebalance", *partition_cols)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))
    return path


def partition_counts(table: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Rows per non-empty partition."""
    return table.groupBy(*partition_cols).agg(F.count(F.lit(1)).alias("rows"))


def partition_bounds(df: DataFrame, ts_col: str = "ordered_at",
                     prefix: str = "purchase_orders") -> DataFrame:
    """Name and half-open ``[start, end)`` bounds of each month that holds a row."""
    months = df.select(F.trunc(ts_col, "month").alias("range_start")).distinct()
    return months.select(
        F.concat(F.lit(prefix + "_"), F.date_format("range_start", "yyyy_MM")).alias("name"),
        "range_start",
        F.add_months("range_start", 1).alias("range_end"))


def yearly_ranges(spark: SparkSession, years: list[int], prefix: str) -> DataFrame:
    rows = [(f"{prefix}_{y}", dt.datetime(y, 1, 1), dt.datetime(y + 1, 1, 1)) for y in years]
    schema = "name string, lo timestamp_ntz, hi timestamp_ntz"
    return spark.createDataFrame(rows, schema)


def route_rows(df: DataFrame, ranges: DataFrame, ts_col: str = "ordered_at") -> DataFrame:
    """Attach the name of the declared range holding each row, else null.

    Ranges are ``[lo, hi)``. Each is listed under every calendar year it
    touches, so the join is an equi-join on the row's year with the bounds as
    a residual condition: a row is tested only against the ranges of its year.
    The declared ranges are a short list written by hand (one row per range
    and year), so they are broadcast.
    """
    last = F.col("hi").cast("timestamp") - F.expr("INTERVAL 1 MICROSECOND")
    keyed = ranges.withColumn("_year", F.explode(F.sequence(F.year(F.col("lo").cast("timestamp")),
                                                            F.year(last))))
    r = F.broadcast(keyed)
    cond = ((F.year(F.col(ts_col)) == r["_year"]) & (F.col(ts_col) >= r["lo"])
            & (F.col(ts_col) < r["hi"]))
    return (df.join(r, cond, "left").withColumnRenamed("name", "partition")
            .drop("lo", "hi", "_year"))


def retention_cutoff(as_of: str | dt.date, months: int) -> dt.date:
    d = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    total = d.year * 12 + (d.month - 1) - months
    return dt.date(total // 12, total % 12 + 1, 1)


def apply_retention(spark: SparkSession, path: str, as_of: str | dt.date,
                    months: int = 24) -> DataFrame:
    """Drop the monthly partitions of a year/month table that start before the cutoff.

    The cutoff is the first day of the ``as_of`` month minus ``months``. The
    report lists every partition found, with ``dropped`` for those removed.
    Only tables written by this process can be pruned.
    """
    if not owns(path):
        raise PermissionError(f"retention only prunes tables this run wrote: {path}")
    cutoff = retention_cutoff(as_of, months)
    table = spark.read.parquet(path)
    report = (partition_counts(table, ["year", "month"])
              .withColumn("partition_start", F.make_date("year", "month", F.lit(1)))
              .withColumn("dropped", F.col("partition_start") < F.lit(cutoff))
              .select("year", "month", "partition_start", "rows", "dropped")
              .checkpoint())
    # One row per partition folder: the listing of a table, not its data.
    for row in report.filter("dropped").select("year", "month").collect():
        delete_path(spark, f"{path.rstrip('/')}/year={row.year}/month={row.month}")
    return report


def partition_sizes(table: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Rows and stored bytes per partition, from the files' own metadata."""
    files = (table.select(*partition_cols, F.col("_metadata.file_path").alias("file"),
                          F.col("_metadata.file_size").alias("size"))
             .groupBy(*partition_cols, "file", "size").agg(F.count(F.lit(1)).alias("n")))
    return files.groupBy(*partition_cols).agg(F.sum("n").alias("rows"),
                                              F.sum("size").cast("long").alias("bytes"))


def _comparable_text(df: DataFrame, column: str) -> F.Column:
    """Text that is equal exactly where the values of ``column`` are."""
    kind, value = df.schema[column].dataType, F.col(f"`{column}`")
    if isinstance(kind, (T.ArrayType, T.StructType)):
        return F.when(value.isNotNull(), F.to_json(F.struct(value), {"ignoreNullFields": "false"}))
    # Adding zero turns -0.0 into 0.0.
    return (value + F.lit(0.0) if isinstance(kind, (T.FloatType, T.DoubleType)) else value).cast("string")


def profile_table(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows, nulls, exact distinct values and text range of each column.

    Counts and ranges need one row per task. For the distinct values each row becomes small pairs of column
    and value. Repeated pairs merge before the shuffle, so no row is copied whole for each column.
    """
    cols = columns or df.columns
    one = df.agg(F.count(F.lit(1)).alias("rows"), *[
        F.struct(F.count(f"`{c}`").alias("filled"), F.min(f"`{c}`").cast("string").alias("lo"), F.max(f"`{c}`").cast("string").alias("hi"))
        .alias(f"_{i}") for i, c in enumerate(cols)])
    each = one.select("rows", F.posexplode(F.array(*[f"_{i}" for i in range(len(cols))])).alias("at", "e"))
    pairs = df.select(F.posexplode(F.array(*[_comparable_text(df, c) for c in cols])).alias("at", "value"))
    values = pairs.filter("value IS NOT NULL").distinct().groupBy("at").agg(F.count("*").alias("n"))
    return (each.join(values, "at", "left")
            .select(F.get(F.array(*[F.lit(c) for c in cols]), F.col("at")).alias("column_name"), "rows",
                    (F.col("rows") - F.col("e.filled")).alias("nulls"), F.coalesce("n", F.lit(0).cast("long")).alias("distinct_values"),
                    F.col("e.lo").alias("min_value"), F.col("e.hi").alias("max_value")))


def day_range(ts_col: str, lo: str | dt.date, hi: str | dt.date) -> F.Column:
    """Inclusive date range as a half-open timestamp range, so it reaches the scan."""
    lo_d = lo if isinstance(lo, dt.date) else dt.date.fromisoformat(lo)
    hi_d = hi if isinstance(hi, dt.date) else dt.date.fromisoformat(hi)
    lo_ts = dt.datetime.combine(lo_d, dt.time())
    hi_ts = dt.datetime.combine(hi_d + dt.timedelta(days=1), dt.time())
    return (F.col(ts_col) >= F.lit(lo_ts).cast("timestamp_ntz")) & \
           (F.col(ts_col) < F.lit(hi_ts).cast("timestamp_ntz"))


def partition_predicate(lo: str | dt.date, hi: str | dt.date) -> F.Column:
    """Year/month predicate equivalent to a date range, for pruning a year/month table."""
    lo_d = lo if isinstance(lo, dt.date) else dt.date.fromisoformat(lo)
    hi_d = hi if isinstance(hi, dt.date) else dt.date.fromisoformat(hi)
    ym = F.col("year") * 12 + F.col("month")
    return ym.between(lo_d.year * 12 + lo_d.month, hi_d.year * 12 + hi_d.month)


def period_summary(orders: DataFrame, lo: str | dt.date, hi: str | dt.date) -> DataFrame:
    """Count, average total and first/last date of distinct orders in a date range."""
    d = orders.filter(day_range("ordered_at", lo, hi)).select(
        "order_id", "total", "ordered_at").distinct()
    return d.agg(F.count(F.lit(1)).alias("orders"),
                 F.avg("total").cast("decimal(16,6)").alias("avg_total"),
                 F.min(F.to_date("ordered_at")).alias("first_day"),
                 F.max(F.to_date("ordered_at")).alias("last_day"))


def branch_sales(orders: DataFrame, day: str | dt.date) -> DataFrame:
    """Sum of totals and order count per branch on one day, largest first."""
    d = orders.filter(day_range("ordered_at", day, day)).select(
        "order_id", "branch_id", "total").distinct()
    return (d.groupBy("branch_id")
            .agg(F.sum("total").alias("amount"), F.count(F.lit(1)).alias("orders"))
            .orderBy(F.col("amount").desc_nulls_last(), "branch_id"))


def write_clustered(df: DataFrame, path: str, keys: list[str], where: F.Column | None,
                    columns: list[str]) -> DataFrame:
    """A filtered, narrowed copy sorted by ``keys``, so selective lookups skip row groups.

    Range partitioning on the full key spreads a hot leading value over several
    files; copies share a key, so they meet in one partition and are dropped there.
    """
    d = df if where is None else df.filter(where)
    d = (d.select(*columns)
         .repartitionByRange(*keys)
         .dropDuplicates(keys)
         .sortWithinPartitions(*keys))
    d.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def insert_with_defaults(rows: DataFrame, target_schema: T.StructType,
                         defaults: dict[str, object]) -> DataFrame:
    """Rows shaped as the target: omitted columns take their default, else null."""
    out = []
    for f in target_schema.fields:
        if f.name in rows.columns:
            out.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            out.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return rows.select(*out)


def read_branches(spark: SparkSession, sources: dict[str, str], schema: T.StructType,
                  label: str = "branch") -> DataFrame:
    """Read same-shaped tables kept apart per branch and stack them with a label."""
    parts = [spark.read.schema(schema).parquet(path).withColumn(label, F.lit(name))
             for name, path in sorted(sources.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
