"""Partitioned sales tables: layouts, bounds, routing, retention, sizes and pruned reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import norm
from tessera.operators import layout as ops
from tessera.session import new_run_dir
from tessera.sources.tables import SCHEMAS, read_table


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchase_orders")


def _distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _orders(spark, data_dir).distinct()


def write_monthly(spark: SparkSession, data_dir: str, path: str) -> str:
    """Store distinct orders partitioned by year, then month, of ``ordered_at``."""
    return ops.write_partitioned(ops.with_year_month(_distinct_orders(spark, data_dir)),
                                 path, ["year", "month"])


def sales_partitioned_write(spark: SparkSession, data_dir: str,
                            path: str | None = None) -> DataFrame:
    """Write the monthly layout and report rows per stored partition."""
    path = write_monthly(spark, data_dir, path or new_run_dir(spark, "sales_monthly"))
    return ops.partition_counts(spark.read.parquet(path), ["year", "month"])


SALES_PARTITIONED_WRITE_SQL = """
SELECT CAST(year(ordered_at) AS INTEGER) AS year, CAST(month(ordered_at) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM purchase_orders) GROUP BY 1, 2
"""


def range_hash_layout(spark: SparkSession, data_dir: str, n: int = 4,
                      path: str | None = None) -> DataFrame:
    """Store orders by year, then by a hash bucket of the customer; rows per bucket."""
    path = path or new_run_dir(spark, "sales_year_bucket")
    d = (_distinct_orders(spark, data_dir)
         .withColumns({"year": F.year("ordered_at").cast("int"),
                       "bucket": ops.bucket_of("customer_id", n)}))
    ops.write_partitioned(d, path, ["year", "bucket"])
    return ops.partition_counts(spark.read.parquet(path), ["year", "bucket"])


def recent_customer_sales(spark: SparkSession, layout_path: str, customer_id: int,
                          since: str, k: int = 100, n: int = 4) -> DataFrame:
    """A customer's newest sales from the year/bucket layout, reading one bucket per year."""
    t = spark.read.parquet(layout_path)
    bucket = ops.bucket_of(F.lit(customer_id).cast("long"), n)
    since_year = int(since[:4])
    return (t.filter((F.col("bucket") == bucket) & (F.col("year") >= since_year)
                     & (F.col("customer_id") == customer_id)
                     & (F.col("ordered_at") >= F.lit(since).cast("timestamp_ntz")))
            .orderBy(F.col("ordered_at").desc(), F.col("order_id").desc()).limit(k))


def partition_bounds(spark: SparkSession, data_dir: str,
                     prefix: str = "purchase_orders") -> DataFrame:
    """Name and bounds of each monthly partition the orders need."""
    return ops.partition_bounds(_orders(spark, data_dir), "ordered_at", prefix)


PARTITION_BOUNDS_SQL = """
SELECT DISTINCT 'purchase_orders_' || strftime(ordered_at, '%Y_%m') AS name,
       CAST(date_trunc('month', ordered_at) AS DATE) AS range_start,
       CAST(date_trunc('month', ordered_at) + INTERVAL 1 MONTH AS DATE) AS range_end
FROM purchase_orders
"""


def route_rows(spark: SparkSession, data_dir: str, years: tuple[int, ...] = (2022, 2023, 2024),
               prefix: str = "purchase_orders") -> DataFrame:
    """Each distinct order with the declared yearly range holding it, or null."""
    d = _distinct_orders(spark, data_dir).select("order_id", "ordered_at")
    return ops.route_rows(d, ops.yearly_ranges(spark, list(years), prefix)).select(
        "order_id", "partition")


ROUTE_ROWS_SQL = """
SELECT DISTINCT order_id,
       CASE WHEN year(ordered_at) IN (2022, 2023, 2024)
            THEN 'purchase_orders_' || CAST(year(ordered_at) AS VARCHAR) END AS partition
FROM purchase_orders
"""


def sales_retention(spark: SparkSession, data_dir: str, as_of: str = "2025-10-15",
                    months: int = 24) -> DataFrame:
    """Write the monthly layout, then drop its partitions older than the retention cutoff."""
    path = write_monthly(spark, data_dir, new_run_dir(spark, "sales_retention"))
    return ops.apply_retention(spark, path, as_of, months)


SALES_RETENTION_SQL = """
SELECT CAST(year(ordered_at) AS INTEGER) AS year, CAST(month(ordered_at) AS INTEGER) AS month,
       CAST(date_trunc('month', ordered_at) AS DATE) AS partition_start,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(date_trunc('month', ordered_at) AS DATE) < DATE '2023-10-01' AS dropped
FROM (SELECT DISTINCT * FROM purchase_orders) GROUP BY 1, 2, 3
"""


def partition_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and stored bytes per yearly partition of the orders table."""
    path = new_run_dir(spark, "sales_yearly")
    d = _distinct_orders(spark, data_dir).withColumn("year", F.year("ordered_at").cast("int"))
    ops.write_partitioned(d, path, ["year"])
    return ops.partition_sizes(spark.read.parquet(path), ["year"])


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column statistics of the orders table, duplicates included."""
    return ops.profile_table(_orders(spark, data_dir))


def period_summary(spark: SparkSession, data_dir: str, lo: str = "2023-06-01",
                   hi: str = "2023-08-31") -> DataFrame:
    """Orders, average total and first and last order day in an inclusive range."""
    return ops.period_summary(_orders(spark, data_dir), lo, hi)


PERIOD_SUMMARY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS orders, CAST(avg(total) AS DECIMAL(16,6)) AS avg_total,
       min(CAST(ordered_at AS DATE)) AS first_day, max(CAST(ordered_at AS DATE)) AS last_day
FROM (SELECT DISTINCT order_id, total, ordered_at FROM purchase_orders)
WHERE CAST(ordered_at AS DATE) BETWEEN DATE '2023-06-01' AND DATE '2023-08-31'
"""


def period_summary_pruned(spark: SparkSession, layout_path: str, lo: str, hi: str) -> DataFrame:
    """period_summary over the monthly layout, reading only the months in range."""
    t = spark.read.parquet(layout_path).filter(ops.partition_predicate(lo, hi))
    return ops.period_summary(t, lo, hi)


def branch_sales(spark: SparkSession, data_dir: str, day: str = "2023-12-25") -> DataFrame:
    """Total order value per branch for one day, largest first."""
    return ops.branch_sales(_orders(spark, data_dir), day)


BRANCH_SALES_SQL = """
SELECT branch_id, CAST(sum(total) AS DECIMAL(22,2)) AS amount, CAST(count(*) AS BIGINT) AS orders
FROM (SELECT DISTINCT order_id, branch_id, total, ordered_at FROM purchase_orders)
WHERE CAST(ordered_at AS DATE) = DATE '2023-12-25'
GROUP BY branch_id ORDER BY amount DESC NULLS LAST, branch_id
"""


def write_clustered(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Sorted, filtered, narrowed copy of the order lines for product lookups."""
    lines = read_table(spark, data_dir, "order_lines")
    return ops.write_clustered(lines, path or new_run_dir(spark, "order_lines_by_product"),
                               ["product_id", "line_id"], F.col("quantity") > 0,
                               ["line_id", "order_id", "product_id", "quantity", "unit_price"])


WRITE_CLUSTERED_SQL = """
SELECT DISTINCT line_id, order_id, product_id, quantity, unit_price FROM order_lines
WHERE quantity > 0
"""


def lookup_keys(spark: SparkSession, data_dir: str, keys: list[int] | None = None) -> DataFrame:
    """Point lookup of distinct orders by key; by default the five smallest keys."""
    o = _orders(spark, data_dir)
    if keys is not None:
        found = o.filter(F.col("order_id").isin(list(keys)))
    else:
        smallest = o.select("order_id").distinct().orderBy("order_id").limit(5)
        found = o.join(F.broadcast(smallest), "order_id", "left_semi")
    return found.select("order_id", "customer_id", "ordered_at", "total").distinct()


LOOKUP_KEYS_SQL = """
SELECT DISTINCT order_id, customer_id, ordered_at, total FROM purchase_orders
WHERE order_id IN (SELECT DISTINCT order_id FROM purchase_orders ORDER BY order_id LIMIT 5)
"""


def filter_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders where any of three predicates is true (null is unknown)."""
    o = _orders(spark, data_dir).select("order_id", "total", "status", "branch_id").distinct()
    return o.filter((F.col("total") > F.lit("1000.00").cast("decimal(12,2)"))
                    | (norm("status") == F.lit("cancelado"))
                    | (F.col("branch_id") == 1))


FILTER_ANY_SQL = """
SELECT DISTINCT order_id, total, status, branch_id FROM purchase_orders
WHERE total > 1000.00 OR lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) = 'cancelado'
   OR branch_id = 1
"""

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("customer_id", T.LongType()),
    T.StructField("total", T.DecimalType(12, 2)), T.StructField("archived", T.BooleanType()),
    T.StructField("note", T.StringType())])


def copy_into(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Append completed orders to an archive table; omitted columns take defaults.

    Rows already stored under ``path`` stay; the table is created when it is absent.
    """
    path = path or new_run_dir(spark, "orders_archive")
    src = (_orders(spark, data_dir).filter(norm("status") == F.lit("completado"))
           .select("order_id", "customer_id", "total").distinct())
    ops.insert_with_defaults(src, ARCHIVE_SCHEMA, {"archived": True}).write.mode(
        "append").parquet(path)
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)


COPY_INTO_SQL = """
SELECT DISTINCT order_id, customer_id, total, true AS archived, CAST(NULL AS VARCHAR) AS note
FROM purchase_orders WHERE lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) = 'completado'
"""


def read_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split accounts into one table per branch, then read them back stacked."""
    root = new_run_dir(spark, "accounts_by_branch")
    accounts = read_table(spark, data_dir, "accounts")
    accounts.write.mode("overwrite").partitionBy("branch").parquet(root)
    # The branch list is the folder listing: one name per stored table.
    names = [r.branch for r in spark.read.parquet(root).select("branch").distinct().collect()]
    schema = T.StructType([f for f in SCHEMAS["accounts"].fields if f.name != "branch"])
    sources = {b: f"{root}/branch={b}" for b in names}
    return ops.read_branches(spark, sources, schema).select(
        "account_id", "account_number", "balance", "branch")


READ_BRANCHES_SQL = "SELECT account_id, account_number, balance, branch FROM accounts"
