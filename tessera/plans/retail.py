"""Retail reports: monthly product sales and top products, customer counts and ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import retail as ops
from tessera.session import new_run_dir
from tessera.sources.tables import read_table


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


# Edge-trimmed, lower-cased text in DuckDB, matching tessera.functions.text.norm.
_N = "lower(regexp_replace({0}, '^\\s+|\\s+$', '', 'g'))"


def monthly_product_sales(spark: SparkSession, data_dir: str, status: str = "Completado",
                          city: str = "Lima", after: str = "2020-01-01") -> DataFrame:
    """Revenue and distinct buyers per product name and month, for one city and status."""
    s, o, l, p = _tables(spark, data_dir, "shoppers", "purchase_orders", "order_lines", "products")
    return ops.monthly_product_sales(s, o, l, p, status, city, after)


MONTHLY_PRODUCT_SALES_SQL = f"""
SELECT regexp_replace(p.product_name, '^\\s+|\\s+$', '', 'g') AS product_name,
       CAST(date_trunc('month', o.ordered_at) AS DATE) AS month,
       CAST(SUM(l.quantity * l.unit_price) AS DECIMAL(31,2)) AS revenue,
       CAST(COUNT(DISTINCT o.customer_id) AS BIGINT) AS buyers
FROM (SELECT DISTINCT * FROM order_lines) l
JOIN (SELECT DISTINCT * FROM purchase_orders) o ON l.order_id = o.order_id
JOIN shoppers s ON s.customer_id = o.customer_id
JOIN products p ON p.product_id = l.product_id
WHERE {_N.format('o.status')} = 'completado'
  AND {_N.format('s.city')} = 'lima'
  AND o.ordered_at >= TIMESTAMP '2020-01-01'
GROUP BY 1, 2
"""


def monthly_top_products(spark: SparkSession, data_dir: str, status: str = "Completado",
                         city: str = "Lima", after: str = "2020-01-01", n: int = 3,
                         summary_path: str | None = None) -> DataFrame:
    """Top ``n`` product names per month by revenue, stored as a summary table.

    Refreshing rewrites the whole summary (months that lost every sale vanish),
    and the stored table is what is returned.
    """
    sales = monthly_product_sales(spark, data_dir, status, city, after)
    top = ops.top_per_month(sales, n)
    path = summary_path or new_run_dir(spark, "monthly_top_products")
    return refresh_summary(top, path)


def refresh_summary(summary: DataFrame, path: str) -> DataFrame:
    """Replace the stored summary as a whole and read it back."""
    summary.write.mode("overwrite").parquet(path)
    return summary.sparkSession.read.parquet(path)


MONTHLY_TOP_PRODUCTS_SQL = f"""
WITH sales AS ({MONTHLY_PRODUCT_SALES_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY month
            ORDER BY revenue DESC NULLS LAST, product_name COLLATE "C" ASC) AS position
  FROM sales)
SELECT month, CAST(position AS INTEGER) AS position, product_name, revenue, buyers
FROM ranked WHERE position <= 3
"""


def late_sales_refresh(spark: SparkSession, data_dir: str, since: str = "2025-10-01 00:00:00", n: int = 3,
                       out_dir: str | None = None) -> DataFrame:
    """Refresh the monthly top products for orders and lines loaded at or after ``since``; return what changed.

    The summary as it stood at ``since`` is stored by month. Only the months of late rows are
    computed again and replaced; the files of all others stay as they are.
    """
    path = out_dir or new_run_dir(spark, "late_sales_refresh")
    shoppers, orders, lines, products = _tables(spark, data_dir, "shoppers", "purchase_orders", "order_lines", "products")
    early = F.col("loaded_at") < F.lit(since).cast("timestamp_ntz")

    def top(some_orders: DataFrame, some_lines: DataFrame) -> DataFrame:
        return ops.top_per_month(ops.monthly_product_sales(shoppers, some_orders, some_lines, products), n)

    old = top(orders.filter(early), lines.filter(early))
    old.write.mode("overwrite").partitionBy("month").parquet(path)
    month = F.trunc("ordered_at", "month")
    late_lines = orders.join(lines.filter(~early).select("order_id"), "order_id", "left_semi")
    # One row per month.
    months = (orders.filter(~early).select(month.alias("month")).union(late_lines.select(month)).distinct()).checkpoint()
    before = spark.read.schema(old.schema).parquet(path).join(months, "month", "left_semi").checkpoint()
    after = top(orders.join(F.broadcast(months), month == F.col("month"), "left_semi"), lines).checkpoint()
    (after.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path))
    values = {"product": "product_name", "revenue": "revenue", "buyers": "buyers"}
    sides = [side.select("month", "position", *[F.col(c).alias(f"{age}_{v}") for v, c in values.items()])
             for age, side in (("old", before), ("new", after))]
    same = F.lit(True)
    for v in values:
        same = same & F.col(f"old_{v}").eqNullSafe(F.col(f"new_{v}"))
    known = sides[0].withColumn("_known", F.lit(True))
    return (sides[1].join(known, ["month", "position"], "left").filter(F.col("_known").isNull() | ~same)
            .select("month", "position", *sides[0].columns[2:], *sides[1].columns[2:]))


_EARLY_TOP_SQL = MONTHLY_TOP_PRODUCTS_SQL
for _table in ("order_lines", "purchase_orders"):
    _EARLY_TOP_SQL = _EARLY_TOP_SQL.replace(f"FROM {_table})", f"FROM {_table} WHERE loaded_at < TIMESTAMP '2025-10-01')")

LATE_SALES_REFRESH_SQL = f"""
SELECT n.month, n.position, o.product_name AS old_product, o.revenue AS old_revenue, o.buyers AS old_buyers,
       n.product_name AS new_product, n.revenue AS new_revenue, n.buyers AS new_buyers
FROM ({MONTHLY_TOP_PRODUCTS_SQL}) n LEFT JOIN ({_EARLY_TOP_SQL}) o ON o.month = n.month AND o.position = n.position
WHERE o.month IS NULL OR (o.product_name, o.revenue, o.buyers) IS DISTINCT FROM (n.product_name, n.revenue, n.buyers)
"""


def orders_per_customer(spark: SparkSession, data_dir: str, city: str = "Lima") -> DataFrame:
    """Distinct orders per shopper of a city, zero for shoppers without orders."""
    s, o = _tables(spark, data_dir, "shoppers", "purchase_orders")
    return ops.orders_per_customer(s, o, city)


ORDERS_PER_CUSTOMER_SQL = f"""
SELECT s.customer_id, s.full_name, CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS order_count
FROM shoppers s LEFT JOIN purchase_orders o ON o.customer_id = s.customer_id
WHERE {_N.format('s.city')} = 'lima'
GROUP BY s.customer_id, s.full_name
"""


def order_count_subquery(spark: SparkSession, data_dir: str, city: str = "Lima") -> DataFrame:
    """orders_per_customer stated as a correlated scalar count."""
    s, o = _tables(spark, data_dir, "shoppers", "purchase_orders")
    return ops.order_count_subquery(s, o, city)


def active_customers(spark: SparkSession, data_dir: str, city: str = "Lima",
                     since: str = "2024-01-01") -> DataFrame:
    """Active shoppers of a city registered strictly after ``since``."""
    (s,) = _tables(spark, data_dir, "shoppers")
    return ops.active_customers(s, city, since)


ACTIVE_CUSTOMERS_SQL = f"""
SELECT customer_id, full_name, email, registered_on FROM shoppers
WHERE active AND {_N.format('city')} = 'lima' AND registered_on > DATE '2024-01-01'
"""


def order_lines_enriched(spark: SparkSession, data_dir: str, city: str = "Lima",
                         after: str = "2025-01-01", hint: str | None = None) -> DataFrame:
    """Lines of a city's orders after a day, with customer, order and product details."""
    s, o, l, p = _tables(spark, data_dir, "shoppers", "purchase_orders", "order_lines", "products")
    return ops.order_lines_enriched(s, o, l, p, city, after, hint)


ORDER_LINES_ENRICHED_SQL = f"""
SELECT DISTINCT l.line_id, o.order_id, o.customer_id, s.full_name, o.ordered_at,
       o.total AS order_total, p.product_id, p.product_name, l.quantity, l.unit_price
FROM order_lines l
JOIN purchase_orders o ON l.order_id = o.order_id
JOIN shoppers s ON s.customer_id = o.customer_id
JOIN products p ON p.product_id = l.product_id
WHERE {_N.format('s.city')} = 'lima' AND o.ordered_at >= TIMESTAMP '2025-01-02'
"""


def big_spenders(spark: SparkSession, data_dir: str, min_total: str = "500.00") -> DataFrame:
    """Shoppers with at least one order above ``min_total``."""
    s, o = _tables(spark, data_dir, "shoppers", "purchase_orders")
    return ops.big_spenders(s, o, min_total)


def big_spenders_exists(spark: SparkSession, data_dir: str, min_total: str = "500.00") -> DataFrame:
    """big_spenders stated as a correlated ``EXISTS``; it plans as the same semi join."""
    s, o = _tables(spark, data_dir, "shoppers", "purchase_orders")
    return ops.big_spenders_exists(s, o, min_total)


BIG_SPENDERS_SQL = """
SELECT customer_id, full_name FROM shoppers
WHERE customer_id IN (SELECT customer_id FROM purchase_orders WHERE total > 500.00)
"""


def customer_spend_rank(spark: SparkSession, data_dir: str, city: str = "Lima") -> DataFrame:
    """Shoppers of a city ranked by total spend, largest first, ties sharing a rank."""
    s, o = _tables(spark, data_dir, "shoppers", "purchase_orders")
    return ops.customer_spend_rank(s, o, city)


CUSTOMER_SPEND_RANK_SQL = f"""
WITH spend AS (
  SELECT s.customer_id, s.full_name, CAST(SUM(o.total) AS DECIMAL(22,2)) AS spend
  FROM shoppers s JOIN (SELECT DISTINCT * FROM purchase_orders) o ON o.customer_id = s.customer_id
  WHERE {_N.format('s.city')} = 'lima' AND o.total IS NOT NULL
  GROUP BY s.customer_id, s.full_name)
SELECT customer_id, full_name, spend,
       CAST(rank() OVER (ORDER BY spend DESC) AS INTEGER) AS spend_rank
FROM spend
"""


def above_average_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders with a total strictly above the average total."""
    (o,) = _tables(spark, data_dir, "purchase_orders")
    return ops.above_average_orders(o)


ABOVE_AVERAGE_ORDERS_SQL = """
WITH d AS (SELECT DISTINCT order_id, customer_id, total FROM purchase_orders)
SELECT order_id, customer_id, total FROM d WHERE total > (SELECT avg(total) FROM d)
"""


def recent_customer_orders(spark: SparkSession, data_dir: str, customer_id: int = 42,
                           since: str = "2024-01-01", k: int = 100) -> DataFrame:
    """A customer's newest ``k`` orders on or after ``since``."""
    (o,) = _tables(spark, data_dir, "purchase_orders")
    return ops.recent_customer_orders(o, customer_id, since, k)


RECENT_CUSTOMER_ORDERS_SQL = """
WITH d AS (SELECT DISTINCT order_id, ordered_at, total, status FROM purchase_orders
           WHERE customer_id = 42 AND ordered_at >= TIMESTAMP '2024-01-01')
SELECT CAST(row_number() OVER (ORDER BY ordered_at DESC, order_id DESC) AS INTEGER) AS position,
       order_id, ordered_at, total, status
FROM d ORDER BY position LIMIT 100
"""


def bought_together(spark: SparkSession, data_dir: str, status: str = "Completado") -> DataFrame:
    """How many completed orders hold each pair of products, and how far that exceeds chance."""
    return ops.bought_together(*_tables(spark, data_dir, "purchase_orders", "order_lines"), status)


BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines
           WHERE order_id IN (SELECT order_id FROM purchase_orders WHERE {_N.format('status')} = 'completado')),
s AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS n
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT product_a, product_b, p.n AS orders_both, a.n AS orders_a, c.n AS orders_b,
       p.n * (SELECT count(DISTINCT order_id) FROM b)::DOUBLE / (a.n::DOUBLE * c.n) AS lift
FROM p JOIN s a ON a.product_id = product_a JOIN s c ON c.product_id = product_b
"""
