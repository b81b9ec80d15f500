"""Mix sources to target weights by dealing fixed-length word blocks to output shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import documents, running_total, staged

#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: No source, and so no document, is repeated more often than this.
MAX_EPOCHS = 3
BLOCK_WORDS = 1024
SHARD_BLOCKS = 4096
#: Rounds of the index permutations, and the most times that an index outside the range is mapped again.
ROUNDS, WALK = 4, 64
#: Slots that one row expands to at most, so no row grows with a source.
SLOT_RUN = 10_000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take from each source: source, rank, source_size, target.

    All sources together share as many words as there are, by weight. A source stops
    at MAX_EPOCHS times its size, and the excess is shared again by weight. With
    sources in order of the level at which they stop, the common level follows from
    sums over those before. One row per source passes through one task here.
    """
    total = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_stop = Window.orderBy("stop", "rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    per = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
           .withColumn("rank", F.row_number().over(by_name) - 1)
           .withColumn("weight", F.get(weights, F.col("rank") % len(WEIGHTS)))
           .withColumn("most", F.col("source_size").cast("double") * MAX_EPOCHS)
           .withColumn("stop", F.col("most") / F.col("weight")))
    level = ((F.sum("source_size").over(total) - F.sum("most").over(by_stop) + F.col("most"))
             / (F.sum("weight").over(total) - F.sum("weight").over(by_stop) + F.col("weight")))
    return (per.withColumn("level", level)
            .withColumn("level", F.min_by(F.when(F.col("level") <= F.col("stop"), F.col("level")),
                                          F.when(F.col("level") <= F.col("stop"), F.col("stop"))).over(total))
            .select("source", "rank", "source_size",
                    F.least("most", F.col("level") * F.col("weight")).alias("target")))


def permuted(index: Column, size: Column, *keys: Column) -> Column:
    """Where a keyed pseudorandom permutation of 0 to ``size`` - 1 takes ``index``.

    A Feistel network over a grid a little larger than the range; what lands outside is mapped again. At most
    one row of the grid lies outside, so up to WALK ** 2 indexes WALK steps always suffice. Beyond that the chance
    to need more is below WALK ** -WALK.
    """
    high = F.ceil(F.sqrt(size.cast("double")))
    low = F.ceil(size / high)

    def turned(at: Column, n: Column) -> Column:
        # The left half moves by a hash of the right one; then the halves change places.
        rows, columns = F.when(n % 2 == 0, high).otherwise(low), F.when(n % 2 == 0, low).otherwise(high)
        return at % columns * rows + (F.floor(at / columns) + F.pmod(F.xxhash64(at % columns, n, *keys), rows)) % rows

    def mapped(at: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), at, lambda now, n: turned(now, n - 1))

    return F.aggregate(F.sequence(F.lit(2), F.lit(WALK)), mapped(index), lambda at, _: F.when(at < size, at).otherwise(mapped(at)))


def block_slots(targets: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 7) -> DataFrame:
    """The output as slots: shard, rank, slot, epoch, block, take.

    A source's words lie end to end in blocks of ``block_words``. Its slots run through
    all its blocks in a pseudorandom order, a new one each time, until its target is met;
    the last slot takes only part of its block. Every slot draws its shard, which
    makes the number of slots of each source in a shard a multinomial draw by
    target, while the totals stay exact.
    """
    shards = F.greatest(F.lit(1), F.ceil(F.sum("target").over(Window.partitionBy()) / (block_words * SHARD_BLOCKS)))
    full = F.floor(F.col("source_size") / block_words)
    plan = (targets.where("source_size > 0")
            .withColumn("shards", shards).withColumn("full", full)
            .withColumn("blocks", F.ceil(F.col("source_size") / block_words))
            .withColumn("words", F.round("target").cast("long")))
    rest = F.col("words") % F.col("source_size")
    slots = F.floor(F.col("words") / F.col("source_size")) * F.col("blocks") + F.ceil(rest / block_words)
    runs = (plan.withColumn("slots", slots).where("slots > 0")
            .withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / SLOT_RUN)))))
    first = F.col("run") * SLOT_RUN
    each = (runs.repartition("rank", "run")
            .withColumn("slot", F.explode(F.sequence(first, F.least(first + SLOT_RUN, F.col("slots")) - 1)))
            .withColumn("epoch", F.floor(F.col("slot") / F.col("blocks")))
            .withColumn("at", F.col("slot") % F.col("blocks")))
    # The short last block closes each epoch; the full ones are permuted.
    block = (F.when(F.col("at") < F.col("full"), permuted(F.col("at"), F.col("full"), F.col("rank"), F.col("epoch"), F.lit(seed)))
             .otherwise(F.col("at")))
    left = F.col("words") - F.col("epoch") * F.col("source_size") - F.col("at") * block_words
    return each.select(F.pmod(F.xxhash64("rank", "slot", F.lit(seed)), F.col("shards")).alias("shard"),
                       "rank", "slot", "epoch", block.alias("block"),
                       F.least(F.lit(block_words), left).alias("take"))


def mix_sources(docs: DataFrame, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Mix ``docs`` by source. Returns the documents with their figures, and the mix itself.

    The first table has a row per input row: row_id, doc_id, source, size, source_size,
    target. The second has a row for each run of words that the mix takes: shard, slot,
    rank of the source, row_id, start (word in the document) and words. A null text has
    size 0 and is never taken; a null source is a source of its own, last in order.
    Both tables are the same in every run over the same rows.
    """
    sizes = staged(docs.select(
        F.monotonically_increasing_id().alias("row_id"), "doc_id", F.col("source").cast("string").alias("source"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size")), "sizes")
    targets = staged(source_targets(sizes), "targets")
    named = targets.withColumnRenamed("source", "_source")
    figures = sizes.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    placed = running_total(figures.where("size > 0").select("rank", "doc_id", "size", "row_id"), ["rank"],
                           ["doc_id", "size", "row_id"], "size", "begin", sizes.count())
    parts = (placed.withColumn("block", F.explode(F.sequence(
                F.floor(F.col("begin") / block_words), F.floor((F.col("begin") + F.col("size") - 1) / block_words))))
             .withColumn("low", F.greatest(F.col("begin") - F.col("block") * block_words, F.lit(0)))
             .withColumn("high", F.least(F.col("begin") + F.col("size") - F.col("block") * block_words, F.lit(block_words))))
    # Slots come from a tiny table but grow with the corpus, so they must never be broadcast.
    mix = (parts.hint("merge").join(block_slots(targets, block_words).hint("merge"), ["rank", "block"]).where("take > low")
           .select("shard", "slot", "rank", "row_id",
                   (F.col("block") * block_words + F.col("low") - F.col("begin")).alias("start"),
                   (F.least("take", "high") - F.col("low")).alias("words")))
    return figures.drop("rank"), mix


def taken_words(docs: DataFrame) -> DataFrame:
    """Per input row: doc_id, size, source_size, target, and taken, the words that the mix takes of it."""
    figures, mix = mix_sources(docs)
    taken = mix.groupBy("row_id").agg(F.sum("words").alias("taken"))
    return figures.join(taken, "row_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def resample(docs: DataFrame) -> DataFrame:
    """``docs``, all columns kept, each as often as the mix takes it, which may be not at all.

    A document taken in part is rounded up or down by a hash of its id, so that sums stay near the targets.
    """
    times = F.col("taken") / F.col("size") + F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(1 << 20)) / (1 << 20)
    often = (taken_words(docs).where("taken > 0").groupBy(F.col("doc_id").alias("_id"))
             .agg(F.max(F.least(F.lit(MAX_EPOCHS), F.floor(times))).cast("int").alias("_times")).where("_times > 0"))
    return (docs.alias("all").join(often.alias("often"), F.col("all.doc_id").eqNullSafe(F.col("often._id")))
            .select(F.struct("all.*").alias("row"), F.explode(F.array_repeat(F.lit(0), F.col("often._times")))).select("row.*"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the default mix takes."""
    return taken_words(documents(spark, data_dir))
