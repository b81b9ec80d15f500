"""Retail analytics over shoppers, purchase orders, order lines and products.

Inputs are raw tables; exact copies are removed inside each operator at the
cheapest point of its plan (after the shuffle that already groups copies).
Text parameters (city, status) compare after trimming and lower-casing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import clean, norm
from tessera.operators.ordering import global_rank
from tessera.sources.tables import stored


def _day(value: str | dt.date) -> F.Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def _start_of(value: str | dt.date) -> F.Column:
    """Midnight at the start of a date, as a zone-less timestamp."""
    return _day(value).cast("timestamp_ntz")


def city_shoppers(shoppers: DataFrame, city: str) -> DataFrame:
    return shoppers.filter(norm("city") == F.lit(city.strip().lower()))


def qualifying_lines(shoppers: DataFrame, orders: DataFrame, lines: DataFrame,
                     products: DataFrame, city: str, since_ts: F.Column,
                     status: str | None = None) -> DataFrame:
    """Distinct lines of orders at or after ``since_ts`` placed by shoppers of ``city``.

    Orders are filtered and joined to the city's shoppers before they meet the
    lines, so the large line table is shuffled once, on ``order_id``; copies are
    dropped after that join, where the partitioning already groups them.
    """
    o = orders.filter(F.col("ordered_at") >= since_ts)
    if status is not None:
        o = o.filter(norm("status") == F.lit(status.strip().lower()))
    o = o.select("order_id", "customer_id", "ordered_at", F.col("total").alias("order_total"))
    c = city_shoppers(shoppers, city).select("customer_id", "full_name")
    oc = o.join(c, "customer_id")
    joined = (lines.select("line_id", "order_id", "product_id", "quantity", "unit_price")
              .join(oc, "order_id")
              .dropDuplicates(["order_id", "line_id"]))
    # The catalogue is capped (it does not grow with the data), so it is broadcast.
    p = products.select("product_id", "product_name")
    return joined.join(p, "product_id")


def monthly_product_sales(shoppers: DataFrame, orders: DataFrame, lines: DataFrame,
                          products: DataFrame, status: str = "Completado", city: str = "Lima",
                          after: str | dt.date = "2020-01-01") -> DataFrame:
    rows = qualifying_lines(shoppers, orders, lines, products, city, _start_of(after), status)
    return (rows.groupBy(clean("product_name").alias("product_name"),
                         F.trunc("ordered_at", "month").alias("month"))
            .agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"),
                 F.countDistinct("customer_id").alias("buyers")))


def top_per_month(sales: DataFrame, n: int = 3) -> DataFrame:
    """Keep the first ``n`` product names of each month by revenue, name breaking ties.

    ``row_number() <= n`` plans as a WindowGroupLimit, so each month is cut to
    ``n`` rows before the window's shuffle.
    """
    w = Window.partitionBy("month").orderBy(F.col("revenue").desc_nulls_last(),
                                            F.col("product_name").asc())
    return (sales.withColumn("position", F.row_number().over(w))
            .filter(F.col("position") <= n)
            .select("month", F.col("position").cast("int"), "product_name", "revenue", "buyers"))


def orders_per_customer(shoppers: DataFrame, orders: DataFrame, city: str = "Lima") -> DataFrame:
    """Per shopper of the city, its distinct order count; 0 when it has none.

    Orders are counted per customer before the join (a map-side combine), so a
    customer with a large share of the orders does not skew the join.
    """
    counts = (orders.groupBy("customer_id")
              .agg(F.countDistinct("order_id").alias("order_count")))
    return (city_shoppers(shoppers, city).select("customer_id", "full_name")
            .join(counts, "customer_id", "left")
            .select("customer_id", "full_name",
                    F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count")))


def order_count_subquery(shoppers: DataFrame, orders: DataFrame, city: str = "Lima") -> DataFrame:
    """The same count stated as a correlated scalar subquery; Catalyst decorrelates it."""
    o = orders.select("order_id", "customer_id").distinct().alias("o")
    s = city_shoppers(shoppers, city).alias("s")
    count = (o.where(F.col("o.customer_id") == F.col("s.customer_id").outer())
             .select(F.count("o.order_id")).scalar())
    return s.select(F.col("s.customer_id"), F.col("s.full_name"),
                    F.coalesce(count, F.lit(0)).cast("long").alias("order_count"))


def active_customers(shoppers: DataFrame, city: str = "Lima",
                     since: str | dt.date = "2024-01-01") -> DataFrame:
    return (city_shoppers(shoppers, city)
            .filter((F.col("active") == F.lit(True)) & (F.col("registered_on") > _day(since)))
            .select("customer_id", "full_name", "email", "registered_on"))


def order_lines_enriched(shoppers: DataFrame, orders: DataFrame, lines: DataFrame,
                         products: DataFrame, city: str = "Lima",
                         after: str | dt.date = "2025-01-01", hint: str | None = None) -> DataFrame:
    """One row per distinct line of the city's orders placed after the day ``after``.

    ``hint`` (broadcast, shuffle_hash, merge) picks the join method of the line
    join; every method returns the same rows.
    """
    since = F.date_add(_day(after), 1).cast("timestamp_ntz")
    o = (orders.filter(F.col("ordered_at") >= since)
         .select("order_id", "customer_id", "ordered_at", F.col("total").alias("order_total")))
    c = city_shoppers(shoppers, city).select("customer_id", "full_name")
    oc = o.join(c, "customer_id")
    if hint:
        oc = oc.hint(hint)
    joined = (lines.select("line_id", "order_id", "product_id", "quantity", "unit_price")
              .join(oc, "order_id")
              .dropDuplicates(["order_id", "line_id"]))
    p = products.select("product_id", "product_name")
    return (joined.join(p, "product_id")
            .select("line_id", "order_id", "customer_id", "full_name", "ordered_at",
                    "order_total", "product_id", "product_name", "quantity", "unit_price"))


def big_spenders(shoppers: DataFrame, orders: DataFrame, min_total: str = "500.00") -> DataFrame:
    """Shoppers with an order above ``min_total``, as a semi join (``IN``)."""
    big = orders.filter(F.col("total") > F.lit(min_total).cast("decimal(12,2)")).select("customer_id").distinct()
    return shoppers.join(big, "customer_id", "left_semi").select("customer_id", "full_name")


def big_spenders_exists(shoppers: DataFrame, orders: DataFrame,
                        min_total: str = "500.00") -> DataFrame:
    """The same question as a correlated ``EXISTS``; it plans as the same semi join."""
    big = orders.filter(F.col("total") > F.lit(min_total).cast("decimal(12,2)")).select("customer_id").distinct()
    o = big.alias("o")
    s = shoppers.alias("s")
    cond = o.where(F.col("o.customer_id") == F.col("s.customer_id").outer()).exists()
    return s.where(cond).select("customer_id", "full_name")


def customer_spend_rank(shoppers: DataFrame, orders: DataFrame, city: str = "Lima") -> DataFrame:
    """Rank shoppers of the city by summed distinct-order totals, ties sharing a rank."""
    spend = (orders.select("order_id", "customer_id", "total").distinct()
             .filter(F.col("total").isNotNull())
             .groupBy("customer_id").agg(F.sum("total").alias("spend")))
    c = city_shoppers(shoppers, city).select("customer_id", "full_name")
    per = c.join(spend, "customer_id")
    return (global_rank(per, "spend", "spend_rank", descending=True)
            .select("customer_id", "full_name", "spend",
                    F.col("spend_rank").cast("int").alias("spend_rank")))


def above_average_orders(orders: DataFrame) -> DataFrame:
    """Distinct orders whose total exceeds the average of all totals.

    The average is never rounded: total * count is compared with the sum.
    """
    d = orders.select("order_id", "customer_id", "total").distinct()
    number = d.select(F.count("total").cast("decimal(19,0)")).scalar()
    return d.filter(F.col("total") * number > d.select(F.sum("total")).scalar())


def recent_customer_orders(orders: DataFrame, customer_id: int = 42,
                           since: str | dt.date = "2024-01-01", k: int = 100) -> DataFrame:
    """A customer's newest ``k`` distinct orders from ``since``, numbered from 1."""
    top = (orders.filter((F.col("customer_id") == F.lit(customer_id))
                         & (F.col("ordered_at") >= _start_of(since)))
           .select("order_id", "ordered_at", "total", "status").distinct()
           .orderBy(F.col("ordered_at").desc(), F.col("order_id").desc())
           .limit(k))
    w = Window.orderBy(F.col("ordered_at").desc(), F.col("order_id").desc())
    # At most k rows reach this window.
    return top.select(F.row_number().over(w).cast("int").alias("position"),
                      "order_id", "ordered_at", "total", "status")


def bought_together(orders: DataFrame, lines: DataFrame, status: str = "Completado") -> DataFrame:
    """Pairs of different products that at least one order of ``status`` holds, with their lift over chance.

    Repeated lines are merged before the shuffle, so an order counts each product once and no
    order is longer than the catalogue. Baskets are stored once for the pairs, the single counts and the total.
    """
    wanted = orders.filter(norm("status") == F.lit(status.strip().lower())).select("order_id")
    baskets = stored(lines.select("order_id", "product_id").distinct().join(wanted, "order_id", "left_semi"), "baskets")
    # Only partners with a larger id follow, so each pair appears once per order.
    pairs = (baskets.withColumnRenamed("product_id", "product_a").join(baskets.withColumnRenamed("product_id", "product_b"), "order_id")
             .filter("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders_both")))
    single = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    number = baskets.select(F.countDistinct("order_id").cast("double")).scalar()
    return (pairs.join(single.toDF("product_a", "orders_a"), "product_a").join(single.toDF("product_b", "orders_b"), "product_b")
            .select("product_a", "product_b", "orders_both", "orders_a", "orders_b",
                    (F.col("orders_both") * number / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))
