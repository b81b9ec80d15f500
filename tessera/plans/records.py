"""Nested records and small reports: flattening, nesting, child lists, stacking and counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import norm
from tessera.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def cross_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered pairs of distinct branches with the account count of each side.

    Accounts are first reduced to one row per branch; only that small table is
    paired with itself, so the work is quadratic in branches, not in accounts.
    """
    per = (_t(spark, data_dir, "accounts").filter(F.col("branch").isNotNull())
           .groupBy("branch").agg(F.count(F.lit(1)).alias("accounts")).checkpoint())
    a = per.select(F.col("branch").alias("from_branch"), F.col("accounts").alias("from_accounts"))
    b = per.select(F.col("branch").alias("to_branch"), F.col("accounts").alias("to_accounts"))
    return (a.join(b, F.col("from_branch") != F.col("to_branch"))
            .select("from_branch", "to_branch", "from_accounts", "to_accounts"))


CROSS_PAIRS_SQL = """
WITH b AS (SELECT branch, count(*) AS n FROM accounts WHERE branch IS NOT NULL GROUP BY branch)
SELECT x.branch AS from_branch, y.branch AS to_branch, x.n AS from_accounts, y.n AS to_accounts
FROM b x JOIN b y ON x.branch <> y.branch
"""


def _author_name() -> F.Column:
    return F.concat(F.col("author.first_name"), F.lit(" "), F.col("author.last_name"))


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book, author and address fields as flat columns; a missing link gives nulls."""
    return _t(spark, data_dir, "books").select(
        "book_id", "title", "isbn", _author_name().alias("author_name"),
        F.col("author.address.city").alias("city"))


FLATTEN_RECORDS_SQL = """
SELECT book_id, title, isbn, author.first_name || ' ' || author.last_name AS author_name,
       author.address.city AS city FROM books
"""


def book_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened books whose author and author's address both exist."""
    books = _t(spark, data_dir, "books").filter(
        F.col("author").isNotNull() & F.col("author.address").isNotNull())
    return books.select("book_id", "title", "isbn", _author_name().alias("author_name"),
                        F.col("author.address.city").alias("city"))


BOOK_CATALOG_SQL = FLATTEN_RECORDS_SQL + " WHERE author IS NOT NULL AND author.address IS NOT NULL"


def nest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct order with its shopper as a struct (null when none matches)."""
    orders = _t(spark, data_dir, "purchase_orders").select(
        "order_id", "ordered_at", "total", "customer_id").distinct()
    shoppers = _t(spark, data_dir, "shoppers").select(
        "customer_id", F.struct("full_name", "email", "city").alias("customer"))
    return orders.join(shoppers, "customer_id", "left").select(
        "order_id", "ordered_at", "total", "customer")


NEST_RECORDS_SQL = """
SELECT o.order_id, o.ordered_at, o.total,
       CASE WHEN s.customer_id IS NULL THEN NULL
            ELSE {'full_name': s.full_name, 'email': s.email, 'city': s.city} END AS customer
FROM (SELECT DISTINCT order_id, ordered_at, total, customer_id FROM purchase_orders) o
LEFT JOIN shoppers s ON s.customer_id = o.customer_id
"""


def collect_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sorted list of (line_id, product_id, quantity) per distinct order.

    Lines are grouped by order before the join, so each list is built where its
    order's lines already sit after one shuffle; an order's list holds only its
    own lines.
    """
    orders = _t(spark, data_dir, "purchase_orders").select("order_id").distinct()
    lines = (_t(spark, data_dir, "order_lines").select("order_id", "line_id", "product_id", "quantity")
             .distinct()
             .groupBy("order_id")
             .agg(F.array_sort(F.collect_list(F.struct("line_id", "product_id", "quantity")))
                  .alias("lines")))
    empty = F.array().cast("array<struct<line_id:bigint,product_id:bigint,quantity:int>>")
    return orders.join(lines, "order_id", "left").select(
        "order_id", F.coalesce("lines", empty).alias("lines"))


COLLECT_CHILDREN_SQL = """
WITH l AS (SELECT DISTINCT order_id, line_id, product_id, quantity FROM order_lines),
g AS (SELECT order_id, list({'line_id': line_id, 'product_id': product_id, 'quantity': quantity}
                           ORDER BY line_id, product_id, quantity) AS lines FROM l GROUP BY order_id)
SELECT o.order_id, coalesce(g.lines, []) AS lines
FROM (SELECT DISTINCT order_id FROM purchase_orders) o LEFT JOIN g ON g.order_id = o.order_id
"""


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct shopper cities, trimmed and lower-cased."""
    return _t(spark, data_dir, "shoppers").select(norm("city").alias("city")).distinct()


DISTINCT_VALUES_SQL = """
SELECT DISTINCT lower(regexp_replace(city, '^[\\s\u00a0\u2000-\u200b\u3000]+|[\\s\u00a0\u2000-\u200b\u3000]+$', '', 'g')) AS city
FROM shoppers
"""


def average_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price and product count per category, null category its own group."""
    return _t(spark, data_dir, "products").groupBy("category").agg(
        F.round(F.avg("price"), 6).cast("decimal(14,6)").alias("avg_price"),
        F.count(F.lit(1)).alias("products"))


AVERAGE_BY_LABEL_SQL = """
SELECT category, CAST(round(avg(price), 6) AS DECIMAL(14,6)) AS avg_price, count(*) AS products
FROM products GROUP BY category
"""

COUNTED_TABLES = ["shoppers", "products", "purchase_orders", "order_lines", "accounts",
                  "transfer_requests", "branch_votes", "app_users", "articles", "audit_trail",
                  "books"]


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every business table, one labelled row each, in one job."""
    parts = [_t(spark, data_dir, n).select(F.lit(n).alias("label")) for n in COUNTED_TABLES]
    return (reduce(DataFrame.unionByName, parts).groupBy("label")
            .agg(F.count(F.lit(1)).alias("rows")))


TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS label, count(*) AS rows FROM {n}" for n in COUNTED_TABLES)


def missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that no order line names."""
    used = _t(spark, data_dir, "order_lines").select("product_id").distinct()
    return (_t(spark, data_dir, "products").join(used, "product_id", "left_anti")
            .select("product_id", "product_name"))


MISSING_KEYS_SQL = """
SELECT product_id, product_name FROM products p
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.product_id = p.product_id)
"""


def stack_tables(spark: SparkSession, data_dir: str, order_id: int | None = None) -> DataFrame:
    """An order's lines stacked over the stock of their products, by column name."""
    all_lines = _t(spark, data_dir, "order_lines")
    if order_id is None:
        lines = all_lines.join(all_lines.agg(F.min("order_id").alias("order_id")), "order_id")
    else:
        lines = all_lines.filter(F.col("order_id") == order_id)
    lines = lines.select("line_id", "product_id", "quantity").distinct()
    stock = (_t(spark, data_dir, "products").join(lines.select("product_id").distinct(), "product_id")
             .select("product_id", "stock").distinct())
    return (lines.withColumn("kind", F.lit("line"))
            .unionByName(stock.withColumn("kind", F.lit("stock")), allowMissingColumns=True)
            .select("kind", "line_id", "product_id", "quantity", "stock"))


STACK_TABLES_SQL = """
WITH l AS (SELECT DISTINCT line_id, product_id, quantity FROM order_lines
           WHERE order_id = (SELECT min(order_id) FROM order_lines))
SELECT 'line' AS kind, line_id, product_id, quantity, CAST(NULL AS INTEGER) AS stock FROM l
UNION ALL
SELECT DISTINCT 'stock', CAST(NULL AS BIGINT), p.product_id, CAST(NULL AS INTEGER), p.stock
FROM products p WHERE p.product_id IN (SELECT product_id FROM l)
"""
