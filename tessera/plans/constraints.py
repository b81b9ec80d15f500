"""Constraint checks and bulk changes over the retail and account tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import clean, norm
from tessera.operators import changes, constraints as cons
from tessera.session import new_run_dir
from tessera.sources.tables import SCHEMAS, read_declared, read_table, table_path


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def account_rules() -> dict[str, F.Column]:
    """The declared column rules of accounts; a null value passes a CHECK rule."""
    return {
        "balance_check": F.col("balance") < 0,
        "holder_missing": F.col("holder").isNull(),
        "holder_length": F.length("holder") > 100,
        "number_length": F.length("account_number") > 20,
        "number_empty": clean("account_number") == F.lit(""),
    }


def check_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that break the declared column rules, one row per broken rule."""
    return cons.broken_rules(_t(spark, data_dir, "accounts"), "account_id", account_rules())


CHECK_ROWS_SQL = """
SELECT account_id, 'balance_check' AS rule FROM accounts WHERE balance < 0
UNION ALL SELECT account_id, 'holder_missing' FROM accounts WHERE holder IS NULL
UNION ALL SELECT account_id, 'holder_length' FROM accounts WHERE length(holder) > 100
UNION ALL SELECT account_id, 'number_length' FROM accounts WHERE length(account_number) > 20
UNION ALL SELECT account_id, 'number_empty' FROM accounts
  WHERE regexp_replace(account_number, '^\\s+|\\s+$', '', 'g') = ''
"""


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line keys held by several rows, and whether those rows are identical."""
    return cons.repeated_keys(_t(spark, data_dir, "order_lines"), "line_id")


CHECK_UNIQUE_SQL = """
SELECT line_id, CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT (line_id, order_id, product_id, quantity, unit_price, loaded_at)) = 1 AS identical
FROM order_lines GROUP BY line_id HAVING count(*) > 1
"""


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct order lines whose order or product does not exist."""
    lines = _t(spark, data_dir, "order_lines").select("line_id", "order_id", "product_id").distinct()
    no_order = cons.orphans(lines, "order_id", _t(spark, data_dir, "purchase_orders"), "order_id")
    # The product catalogue is capped in size, so its key list is broadcast.
    products = _t(spark, data_dir, "products").select("product_id")
    no_product = cons.orphans(lines, "product_id", products, "product_id")
    return (no_order.select("line_id", F.lit("order").alias("missing"))
            .unionByName(no_product.select("line_id", F.lit("product").alias("missing"))))


CHECK_FOREIGN_KEY_SQL = """
SELECT DISTINCT line_id, 'order' AS missing FROM order_lines l
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.order_id = l.order_id)
UNION ALL
SELECT DISTINCT line_id, 'product' FROM order_lines l
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id)
"""


def delete_cascade(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete cancelled orders and their lines; store both tables without them."""
    out = out_dir or new_run_dir(spark, "delete_cascade")
    orders = _t(spark, data_dir, "purchase_orders").distinct()
    lines = _t(spark, data_dir, "order_lines").distinct()
    kept_o, kept_l, gone_o, gone_l = cons.delete_cascade(
        orders, "order_id", norm("status") == F.lit("cancelado"), lines, "order_id")
    kept_o.write.mode("overwrite").parquet(f"{out}/purchase_orders")
    kept_l.write.mode("overwrite").parquet(f"{out}/order_lines")
    return (gone_o.select(F.lit("purchase_orders").alias("table_name"),
                          F.col("order_id").alias("row_id"))
            .unionByName(gone_l.select(F.lit("order_lines").alias("table_name"),
                                       F.col("line_id").alias("row_id")).distinct()))


DELETE_CASCADE_SQL = """
WITH gone AS (SELECT DISTINCT order_id FROM purchase_orders
              WHERE lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) = 'cancelado')
SELECT 'purchase_orders' AS table_name, order_id AS row_id FROM gone
UNION ALL
SELECT DISTINCT 'order_lines', line_id FROM order_lines WHERE order_id IN (SELECT order_id FROM gone)
"""


def delete_restrict(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete inactive products unless order lines still refer to them."""
    out = out_dir or new_run_dir(spark, "delete_restrict")
    kept, decided = cons.delete_restrict(
        _t(spark, data_dir, "products"), "product_id", F.col("active") == F.lit(False),
        _t(spark, data_dir, "order_lines"), "product_id")
    kept.write.mode("overwrite").parquet(f"{out}/products")
    return decided


DELETE_RESTRICT_SQL = """
SELECT product_id, NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.product_id = p.product_id) AS deleted
FROM products p WHERE active = false
"""

def _bad_line() -> F.Column:
    return (F.col("quantity").isNull() | (F.col("quantity") <= 0)
            | F.col("unit_price").isNull() | F.col("_known").isNull())


def _checked_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _t(spark, data_dir, "order_lines").distinct()
    known = (_t(spark, data_dir, "products").select(
        "product_id", F.lit(True).alias("_known")))
    return lines.join(known, "product_id", "left").withColumn("bad", _bad_line()).drop("_known")


def accept_whole_groups(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accept or reject each order whole: one bad line rejects the order and all its lines."""
    out = out_dir or new_run_dir(spark, "accept_whole_groups")
    orders = _t(spark, data_dir, "purchase_orders").distinct()
    lines = _checked_lines(spark, data_dir)
    per = cons.judge_groups(lines, "order_id", F.col("bad"))
    verdict = (orders.select("order_id").join(per, "order_id", "left")
               .select("order_id", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
                       F.coalesce("bad_lines", F.lit(0)).cast("long").alias("bad_lines"))
               .withColumn("accepted", F.col("bad_lines") == 0)
               .checkpoint())
    ok = verdict.filter("accepted").select("order_id")
    bad = verdict.filter(~F.col("accepted")).select("order_id")
    orders.join(ok, "order_id", "left_semi").write.mode("overwrite").parquet(f"{out}/orders")
    lines.drop("bad").join(ok, "order_id", "left_semi").write.mode("overwrite").parquet(f"{out}/lines")
    orders.join(bad, "order_id", "left_semi").write.mode("overwrite").parquet(f"{out}/rejected_orders")
    lines.join(bad, "order_id", "left_semi").write.mode("overwrite").parquet(f"{out}/rejected_lines")
    return verdict


ACCEPT_WHOLE_GROUPS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
b AS (SELECT l.order_id, (l.quantity IS NULL OR l.quantity <= 0 OR l.unit_price IS NULL
              OR p.product_id IS NULL) AS bad
      FROM l LEFT JOIN products p ON p.product_id = l.product_id),
o AS (SELECT DISTINCT order_id FROM purchase_orders)
SELECT o.order_id, CAST(count(b.order_id) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE b.bad) AS BIGINT) AS bad_lines,
       count(*) FILTER (WHERE b.bad) = 0 AS accepted
FROM o LEFT JOIN b ON b.order_id = o.order_id GROUP BY o.order_id
"""

MERGE_COLUMNS = ["line_id", "order_id", "product_id", "quantity", "unit_price", "loaded_at"]


def order_lines_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      stored: str | None = None) -> DataFrame:
    """Merge arriving lines into the table at ``stored``, keyed by line id; an existing row wins.

    The merged table is written to ``out_dir``, a folder other than ``stored``. Without
    ``stored`` the table starts empty. Merging the same lines again changes nothing.
    """
    out = out_dir or new_run_dir(spark, "order_lines_merge")
    batch = _t(spark, data_dir, "order_lines").select(*MERGE_COLUMNS)
    target = spark.read.schema(batch.schema).parquet(stored) if stored else batch.limit(0)
    cons.insert_if_absent(target, batch, "line_id", ["loaded_at", "line_id"]).write.parquet(out)
    return spark.read.schema(batch.schema).parquet(out)


ORDER_LINES_MERGE_SQL = """
SELECT line_id, order_id, product_id, quantity, unit_price, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at, line_id) AS rn
  FROM order_lines) WHERE rn = 1
"""


def confirm_order_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Set each order's total to the sum of its line amounts and mark it confirmed."""
    out = out_dir or new_run_dir(spark, "confirm_order_totals")
    orders = _t(spark, data_dir, "purchase_orders").distinct()
    lines = _t(spark, data_dir, "order_lines").distinct()
    updated = changes.update_from_aggregate(orders, lines)
    updated.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("order_id", "total", "status")


CONFIRM_ORDER_TOTALS_SQL = """
WITH s AS (SELECT order_id, sum(quantity * unit_price) AS t FROM (SELECT DISTINCT * FROM order_lines)
           GROUP BY order_id)
SELECT DISTINCT o.order_id, CAST(s.t AS DECIMAL(31,2)) AS total, 'CONFIRMADO' AS status
FROM purchase_orders o LEFT JOIN s ON s.order_id = o.order_id
"""


def assign_keys(spark: SparkSession, data_dir: str, existing_max: int = 0) -> DataFrame:
    """Surrogate keys after ``existing_max`` for shoppers by registration date, then id."""
    s = _t(spark, data_dir, "shoppers").select("customer_id", "registered_on")
    keyed = changes.assign_keys(s, [F.col("registered_on").asc_nulls_last(),
                                    F.col("customer_id").asc()], existing_max)
    return keyed.select("customer_id", "surrogate_key")


ASSIGN_KEYS_SQL = """
SELECT customer_id, CAST(row_number() OVER (ORDER BY registered_on ASC NULLS LAST, customer_id)
       AS BIGINT) AS surrogate_key FROM shoppers
"""


def affected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts each balance update (one per request debiting an account) would touch."""
    req = _t(spark, data_dir, "transfer_requests").filter(F.col("from_account").isNotNull())
    acc = _t(spark, data_dir, "accounts")
    return changes.affected_rows(req, "request_id", acc, ("from_account", "account_number"))


AFFECTED_ROWS_SQL = """
SELECT r.request_id, CAST(count(a.account_id) AS BIGINT) AS affected, count(a.account_id) = 0 AS unmatched
FROM transfer_requests r LEFT JOIN accounts a ON a.account_number = r.from_account
WHERE r.from_account IS NOT NULL GROUP BY r.request_id
"""


def deactivate_overdrawn(spark: SparkSession, data_dir: str,
                         as_of: str = "2026-01-01 00:00:00", out_dir: str | None = None) -> DataFrame:
    """Deactivate overdrawn accounts, bumping version and modification time."""
    out = out_dir or new_run_dir(spark, "deactivate_overdrawn")
    stamp = F.lit(dt.datetime.fromisoformat(as_of)).cast("timestamp_ntz")
    updated = changes.update_where(
        _t(spark, data_dir, "accounts"), F.col("balance") < 0,
        {"active": F.lit(False), "version": F.col("version") + 1, "last_modified": stamp})
    updated.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("account_id", "active", "version", "last_modified")


DEACTIVATE_OVERDRAWN_SQL = """
SELECT account_id, CASE WHEN balance < 0 THEN false ELSE active END AS active,
       CASE WHEN balance < 0 THEN version + 1 ELSE version END AS version,
       CASE WHEN balance < 0 THEN TIMESTAMP '2026-01-01 00:00:00' ELSE last_modified END AS last_modified
FROM accounts
"""

RETAIL_TABLES = ["shoppers", "products", "purchase_orders", "order_lines"]


def retail_clean_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the raw retail tables, drop copies, quarantine rule breakers, store clean tables.

    The result is the quarantine: one row per (table, row id, broken rule).
    Reruns read the same inputs and write the same outputs to a new folder.
    """
    out = out_dir or new_run_dir(spark, "retail_clean_load")
    raw = {n: read_declared(spark, table_path(data_dir, n), SCHEMAS[n]).distinct()
           for n in RETAIL_TABLES}
    shopper_ids = raw["shoppers"].select(F.col("customer_id").alias("_c"), F.lit(True).alias("_shopper"))
    order_ids = raw["purchase_orders"].select(F.col("order_id").alias("_o"),
                                              F.lit(True).alias("_order")).distinct()
    product_ids = (raw["products"].select(F.col("product_id").alias("_p"),
                                                     F.lit(True).alias("_product")))
    orders = raw["purchase_orders"].join(shopper_ids, F.col("customer_id") == F.col("_c"), "left")
    lines = (raw["order_lines"]
             .join(order_ids, F.col("order_id") == F.col("_o"), "left")
             .join(product_ids, F.col("product_id") == F.col("_p"), "left"))
    checked = {
        "purchase_orders": cons.with_reasons(orders, {"customer_fk": F.col("_shopper").isNull()}),
        "order_lines": cons.with_reasons(lines, {
            "order_fk": F.col("_order").isNull(),
            "product_fk": F.col("_product").isNull(),
            "quantity_check": F.col("quantity") <= 0,
            "quantity_missing": F.col("quantity").isNull(),
            "price_missing": F.col("unit_price").isNull()}),
        "products": cons.with_reasons(raw["products"], {"stock_check": F.col("stock") < 0}),
        "shoppers": cons.with_reasons(raw["shoppers"], {}),
    }
    quarantine = None
    for name, df in checked.items():
        key = SCHEMAS[name].fields[0].name
        df = df.checkpoint()
        df.filter(F.size("reasons") == 0).select(*SCHEMAS[name].names).write.mode(
            "overwrite").parquet(f"{out}/clean/{name}")
        q = df.select(F.lit(name).alias("table_name"), F.col(key).alias("row_id"),
                      F.explode("reasons").alias("rule"))
        quarantine = q if quarantine is None else quarantine.unionByName(q)
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


RETAIL_CLEAN_LOAD_SQL = """
WITH o AS (SELECT DISTINCT * FROM purchase_orders), l AS (SELECT DISTINCT * FROM order_lines),
p AS (SELECT DISTINCT * FROM products)
SELECT 'purchase_orders' AS table_name, order_id AS row_id, 'customer_fk' AS rule FROM o
  WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM shoppers)
UNION ALL SELECT 'order_lines', line_id, 'order_fk' FROM l
  WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM purchase_orders)
UNION ALL SELECT 'order_lines', line_id, 'product_fk' FROM l
  WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products)
UNION ALL SELECT 'order_lines', line_id, 'quantity_check' FROM l WHERE quantity <= 0
UNION ALL SELECT 'order_lines', line_id, 'quantity_missing' FROM l WHERE quantity IS NULL
UNION ALL SELECT 'order_lines', line_id, 'price_missing' FROM l WHERE unit_price IS NULL
UNION ALL SELECT 'products', product_id, 'stock_check' FROM p WHERE stock < 0
"""
