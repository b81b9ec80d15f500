"""Order fulfilment against product stock, serially exact.

Orders are taken in (ordered_at, order_id) order. An order is rejected whole
when a line is bad or when any of its products lacks the stock it asks for
after the orders accepted before it. Each (order, product) pair becomes one
debit leg on the product's stock.

Stock only shrinks, so most orders need no replay. One that asks for more than is
left now fails whatever comes before it, and one whose products have enough for all
orders up to it succeeds. The per-product folds of ``tessera.operators.sequential`` decide the
earliest of the others. What these leave in stock settles most later orders in turn, so
the folds see few orders beyond those that the stock can serve.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.sequential import CHUNK_LEGS, accepted_units, order_micros, replay
from tessera.sources.tables import stored

#: Legs that are replayed at a time, about.
REPLAY_LEGS = 500_000
#: Ranges of the order time in which the demand for each product is added up.
SPANS = 64


class Fulfilment(NamedTuple):
    decisions: DataFrame   # order_id, accepted, total, status
    stock: DataFrame       # products with the stock left after accepted orders
    lines: DataFrame       # lines of accepted orders with their subtotal
    rounds: int


def fulfil(orders: DataFrame, lines: DataFrame, products: DataFrame,
           chunk_legs: int = CHUNK_LEGS, replay_legs: int = REPLAY_LEGS) -> Fulfilment:
    """Fulfil ``orders`` (one row per order_id) from ``lines`` against ``products``.

    About ``replay_legs`` legs are replayed at a time, and a product with more than
    ``chunk_legs`` of them folds in several tasks. ``orders`` and ``lines`` are read several
    times, so they should be plain scans.
    """
    known = products.select("product_id", F.lit(True).alias("_known"))
    checked = (lines.join(known, "product_id", "left")
               .withColumn("_bad", F.col("quantity").isNull() | (F.col("quantity") <= 0)
                           | F.col("unit_price").isNull() | F.col("_known").isNull()))
    per_order = checked.groupBy("order_id").agg(
        F.max(F.col("_bad").cast("int")).alias("_any_bad"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("_total"))
    base = stored(orders.select("order_id", "ordered_at").join(per_order, "order_id", "left")
                  .withColumn("base_ok", F.coalesce(F.col("_any_bad") == 0, F.lit(True))), "base")
    # One leg per (order, product): quantities of a product within an order add up.
    legs = (checked.filter(~F.col("_bad"))
            .groupBy("order_id", "product_id").agg(F.sum("quantity").cast("long").alias("amount"))
            .join(base.select("order_id", "ordered_at", "base_ok"), "order_id")
            .join(products.select("product_id", F.col("stock").cast("long").alias("opening")),
                  "product_id")
            .select(F.col("order_id").alias("unit"), F.col("product_id").alias("key"),
                    F.col("ordered_at").alias("o1"), F.col("order_id").alias("o2"),
                    "opening", "amount", "base_ok"))
    sold, rounds = _served(legs.filter("base_ok"), chunk_legs, replay_legs)
    served = sold.select(F.col("unit").alias("order_id"), F.lit(True).alias("ok")).distinct()
    # An order without lines asks for nothing.
    decided = stored(base.join(served, "order_id", "left")
                     .select("order_id", F.coalesce("ok", F.col("_any_bad").isNull()).alias("ok"), "_total"), "decided")
    decisions = (orders.join(decided, "order_id")
                 .select("order_id", F.col("ok").alias("accepted"),
                         F.when(F.col("ok"), F.coalesce("_total", F.lit(0)))
                         .otherwise(F.col("total")).cast("decimal(31,2)").alias("total"),
                         F.when(F.col("ok"), F.lit("CONFIRMADO")).otherwise(F.col("status"))
                         .alias("status")))
    used = (sold.groupBy(F.col("key").alias("product_id"))
            .agg(F.sum("amount").alias("_used")))
    stock = (products.join(used, "product_id", "left")
             .withColumn("stock", (F.col("stock") - F.coalesce("_used", F.lit(0))).cast("int"))
             .select(*products.columns))
    accepted_lines = (lines.join(decided.filter("ok"), "order_id", "left_semi")
                      .withColumn("subtotal", (F.col("quantity") * F.col("unit_price"))
                                  .cast("decimal(21,2)")))
    return Fulfilment(decisions, stock, accepted_lines, rounds)


def _served(legs: DataFrame, chunk_legs: int, replay_legs: int) -> tuple[DataFrame, int]:
    """The legs (unit, key, amount) of the orders that the stock can serve, and the rounds of all replays."""
    waiting = stored(legs.withColumn("at", order_micros(legs)), "waiting")
    left = stored(waiting.groupBy("key").agg(F.min("opening").alias("left")), "left")
    waiting = waiting.drop("opening")
    served, rounds = [], 0
    first_at, last_at = waiting.agg(F.min("at"), F.max("at")).first()
    while True:
        judged = stored(_judge(waiting, left, first_at, last_at), "judged")
        served.append(judged.filter("enough").select("unit", "key", "amount"))
        left = _after(left, served[-1])
        waiting = judged.filter("NOT enough").drop("enough")
        size, last_at = waiting.agg(F.count("*"), F.max("at")).first()
        if not size:
            return reduce(DataFrame.union, served), rounds
        last = last_at if size <= replay_legs else waiting.agg(F.percentile_approx("at", replay_legs / size)).first()[0]
        first = waiting.filter(F.col("at") <= last)
        replayed = replay(first.join(left, "key").select(
            "unit", "key", "o1", F.col("unit").alias("o2"), F.lit(0).alias("o3"), F.col("left").alias("opening"), "amount",
            F.lit(True).alias("is_debit"), F.lit(True).alias("base_ok")), chunk_legs=chunk_legs)
        rounds += replayed.rounds
        served.append(stored(first.join(accepted_units(replayed).filter("ok"), "unit", "left_semi")
                             .select("unit", "key", "amount"), "served"))
        if size <= replay_legs:
            return reduce(DataFrame.union, served), rounds
        left = _after(left, served[-1])
        waiting, first_at = waiting.filter(F.col("at") > last), last


def _judge(waiting: DataFrame, left: DataFrame, first_at: int | None, last_at: int | None) -> DataFrame:
    """Drop the orders that ask for more than is left; ``enough`` marks those that succeed whatever comes before them.

    A product has enough up to a span of time if all orders until its end together ask for no more than is left. So
    orders that succeed may be taken from stock first, which changes nothing for the others. The spans
    cover the time from ``first_at`` to ``last_at``.
    """
    lo, hi = (F.lit(at).cast("long") for at in (first_at, last_at))
    legs = waiting.withColumn("_span", F.floor((F.col("at") - lo) / (hi - lo + 1) * SPANS))
    until = Window.partitionBy("key").orderBy("_span")
    short = (legs.groupBy("key", "_span").agg(F.sum("amount").alias("_asked"))
             .withColumn("_asked", F.sum("_asked").over(until)).join(left, "key")
             .groupBy("key", "left").agg(F.min(F.when(F.col("_asked") > F.col("left"), F.col("_span"))).alias("_short")))
    order = Window.partitionBy("unit")
    return (legs.join(short, "key")
            .withColumn("_fails", F.max(F.col("amount") > F.col("left")).over(order))
            .withColumn("enough", F.min(F.coalesce(F.col("_span") < F.col("_short"), F.lit(True))).over(order))
            .filter("NOT _fails").select(*waiting.columns, "enough"))


def _after(left: DataFrame, sold: DataFrame) -> DataFrame:
    """Stock left per product once ``sold`` is taken."""
    taken = sold.groupBy("key").agg(F.sum("amount").alias("_taken"))
    return stored(left.join(taken, "key", "left").select("key", (F.col("left") - F.coalesce("_taken", F.lit(0))).alias("left")), "left")
