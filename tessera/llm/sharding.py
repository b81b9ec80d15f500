"""Put documents into shards of equal row counts while copies of one text stay together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import documents, running_total, staged

SHARDS = 8


def _settle(state: DataFrame, quotas: DataFrame) -> DataFrame:
    """Move group members to the shard of most of their neighbours until no move is left.

    ``state`` counts the members of each group in each shard (grp, shard, n): members of a
    group are all linked to each other, so a member's neighbours are these counts. In a
    round every group picks the shard that holds most of it among those with room.
    Members elsewhere ask to move there, and the largest groups go first until the
    quota is full; a group at the limit moves in part. A move never leads to a shard
    with fewer neighbours, so the number of cut links falls in each round and the loop ends.
    """
    while True:
        load = state.groupBy("shard").agg(F.sum("n").alias("load"))
        room = staged(quotas.join(load, "shard", "left").select(
            "shard", F.greatest(F.lit(0), F.col("quota") - F.coalesce("load", F.lit(0))).alias("room")), "room")
        by_size = F.struct("n", F.xxhash64("grp", "shard").alias("mix"), "shard")
        goal = (state.join(room, "shard").where("room > 0").groupBy("grp")
                .agg(F.max(by_size).alias("top")).select("grp", F.col("top.shard").alias("goal"), F.col("top.n").alias("there"),
                                                         F.col("top.mix").alias("mix")))
        # Of two equal counts only one moves, towards the larger hash.
        asks = (state.join(goal, "grp").where(
                    (F.col("shard") != F.col("goal")) & ((F.col("n") < F.col("there")) |
                    ((F.col("n") == F.col("there")) & (F.xxhash64("grp", "shard") < F.col("mix")))))
                .select("grp", "shard", "goal", "n", (-F.col("there")).alias("rank")))
        asks = staged(asks, "asks")
        count = asks.count()
        if not count:
            return state
        queue = running_total(asks, ["goal"], ["grp", "rank", "shard"], "n", "before", count)
        granted = F.least("n", F.greatest(F.lit(0), F.col("room") - F.col("before")))
        moves = staged(queue.join(room.withColumnRenamed("shard", "goal"), "goal")
                       .select("grp", "shard", "goal", granted.alias("n")).where("n > 0"), "moves")
        state = staged(state.union(moves.select("grp", "shard", -F.col("n")))
                       .union(moves.select("grp", F.col("goal"), "n"))
                       .groupBy("grp", "shard").agg(F.sum("n").alias("n")).where("n > 0"), "state")


def balanced_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Assign rows to shards whose row counts differ by one at most.

    Rows with equal texts are linked. Linked rows start in shards drawn by hash, and
    balanced label propagation brings them together under each shard's quota. Rows
    without a link fill what is left. A group larger than the room in one shard is split.

    Returns per input row doc_id, size (UTF-8 bytes of the text plus 1), text_crc32,
    shard and slot, gapless from 0 in each shard. A null text counts as empty but is
    linked with empty texts all the same. Other columns are ignored. Reruns over the
    same files agree.
    """
    text = F.coalesce("text", F.lit(""))
    rows = staged(docs.select(
        F.monotonically_increasing_id().alias("row_id"), "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("grp"), F.lit(1).cast("long").alias("one")), "rows")
    total = rows.count()
    quotas = docs.sparkSession.createDataFrame(
        [(s, total // shards + (s < total % shards)) for s in range(shards)], "shard int, quota long")
    sizes = rows.groupBy("grp").agg(F.count("*").alias("members")).where("members > 1")
    linked = staged(running_total(rows.join(sizes, "grp").drop("members"), ["grp"], ["row_id"], "one", "member", total)
                    .select("row_id", "grp", "member"), "linked")
    start = F.pmod(F.xxhash64("row_id", F.lit(3)), F.lit(shards)).cast("int")
    state = _settle(staged(linked.groupBy("grp", start.alias("shard")).agg(F.count("*").alias("n")), "state"), quotas)

    # Where each group's members begin, among the group and in the shard.
    in_group = Window.partitionBy("grp").orderBy("shard").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = running_total(state, ["shard"], ["grp"], "n", "first", state.count()).withColumn(
        "low", F.sum("n").over(in_group) - F.col("n"))
    here = (F.col("member") >= F.col("low")) & (F.col("member") < F.col("low") + F.col("n"))
    settled = (linked.join(placed, "grp").where(here)
               .select("row_id", "shard", (F.col("first") + F.col("member") - F.col("low")).alias("slot"))
               .join(quotas, "shard").where("slot < quota").select("row_id", "shard", "slot"))
    settled = staged(settled, "settled")

    # The others take the free slots in order.
    taken = settled.groupBy("shard").agg(F.count("*").alias("used"))
    in_order = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    free = (quotas.join(taken, "shard", "left").select("shard", F.coalesce("used", F.lit(0)).alias("used"), "quota")
            .withColumn("upto", F.sum(F.col("quota") - F.col("used")).over(in_order))
            .withColumn("from", F.col("upto") - F.col("quota") + F.col("used")))
    others = running_total(rows.join(settled, "row_id", "left_anti").select("row_id", "one"),
                           [], ["row_id"], "one", "place", total)
    filled = (others.join(F.broadcast(free), (F.col("place") >= F.col("from")) & (F.col("place") < F.col("upto")))
              .select("row_id", "shard", (F.col("place") - F.col("from") + F.col("used")).alias("slot")))
    return rows.join(settled.union(filled), "row_id").select("doc_id", "size", "text_crc32", "shard", "slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of equal row counts."""
    return balanced_shards(documents(spark, data_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
