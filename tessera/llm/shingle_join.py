"""Near copies: a Jaccard join on word 5-grams with rare-first prefixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import documents, linked_groups, staged

#: Words in a shingle.
WORDS = 5
#: Counters that all shingles share in the frequency table, and in one row of it; a fixed size however large the corpus.
COUNTERS, COUNTED = 1 << 23, 1 << 16
#: 64-bit words of the parity signature.
SIGNATURE = 4
#: The same for the longer signature that pairs are checked with before their sets are moved.
LONG_SIGNATURE = 32
#: Bits of the filter that spares most texts a shuffle. Its size is fixed; a full filter only spares less.
FILTER_BITS = 1 << 23

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_GAP = np.zeros(256, dtype=bool)
_GAP[[32, *range(9, 14)]] = True
_LETTER = np.random.default_rng(17).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word of a whole text, A-Z lower-cased; words end at white space."""
    raw = _LOWER[np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)]
    if not len(raw):
        return np.zeros(0, dtype=np.uint64)
    gap = np.concatenate([[True], _GAP[raw], [True]])
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(_LETTER[raw] * _powers(_BASE, len(raw)), dtype=np.uint64)])
    return _mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(raw))[starts])


def shingles(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a list of words, ascending, and where each begins first.

    Fewer words than a shingle has count as one shingle; no words give none.
    """
    if not len(words):
        return words, np.zeros(0, dtype=np.int64)
    size = min(WORDS, len(words))
    total = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        total = _mix(total * np.uint64(_BASE) + words[k: len(words) - size + 1 + k])
    return np.unique(total, return_index=True)


def _set_id(grams: np.ndarray) -> int:
    return int(_mix(grams + np.uint64(len(grams))).sum(dtype=np.uint64).astype(np.int64))


def _parity(grams: np.ndarray, size: int) -> np.ndarray:
    """For each of 64 * ``size`` classes of shingles, whether the set holds an odd number of them."""
    counts = np.bincount((grams >> np.uint64(7)).astype(np.int64) % (64 * size), minlength=64 * size)
    return np.packbits((counts % 2).astype(np.uint8)).view(np.int64)


def _levels(docs: DataFrame) -> np.ndarray:
    """How many documents hold the shingles of each counter, over the whole corpus, in steps of an eighth of a doubling.

    A task sends its counters as bytes, which is a small part of what it reads. One that
    counts more than 255 in a task counts 255.
    """
    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(COUNTERS, dtype=np.uint8)
        for part in parts:
            for text in part["text"]:
                used = (shingles(word_hashes(text))[0] % np.uint64(COUNTERS)).astype(np.int64)
                counts[used] += counts[used] < 255
        rows = counts.reshape(-1, COUNTED)
        used = np.flatnonzero(rows.any(axis=1))
        yield pd.DataFrame({"row": used, "counts": [rows[i].tobytes() for i in used]})

    def total(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(COUNTED)
        for part in rows["counts"]:
            counts += np.frombuffer(part, dtype=np.uint8)
        level = np.minimum(np.round(8 * np.log2(counts + 1)), 255).astype(np.uint8)
        return pd.DataFrame({"row": rows["row"].iloc[:1], "counts": [level.tobytes()]})

    kind = "row int, counts binary"
    found = docs.select("text").mapInPandas(count, kind).groupBy("row").applyInPandas(total, kind).collect()
    levels = np.zeros((COUNTERS // COUNTED, COUNTED), dtype=np.uint8)
    for row in found:
        levels[row["row"]] = np.frombuffer(row["counts"], dtype=np.uint8)
    return levels.ravel()


def _describe(docs: DataFrame, threshold: int) -> DataFrame:
    """Per row doc_id, n_shingles, set_id (a checksum of its set), bits (its parity signature) and head,
    the prefix of the set, rarest first.

    Two sets that reach the threshold always share a shingle of both heads, in whatever order all
    sets are sorted. Sorted by frequency, passages that many documents share come last.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_levels(docs))

    def describe(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        levels = shared.value
        for part in parts:
            sizes, ids, bits, heads = [], [], [], []
            for text in part["text"]:
                grams = shingles(word_hashes(text))[0]
                n = len(grams)
                rare = np.argsort(levels[(grams % np.uint64(COUNTERS)).astype(np.int64)], kind="stable")
                sizes.append(n)
                ids.append(_set_id(grams))
                bits.append(_parity(grams, SIGNATURE))
                heads.append(grams[rare[: n - -(-threshold * n // 100) + 1]].view(np.int64))
            yield pd.DataFrame({"doc_id": part["doc_id"], "n_shingles": sizes, "set_id": ids, "bits": bits, "head": heads})

    return staged(docs.select("doc_id", "text").mapInPandas(
        describe, "doc_id long, n_shingles long, set_id long, bits array<long>, head array<long>"), "heads")


def _full_sets(docs: DataFrame, chosen: DataFrame, nameless: DataFrame) -> DataFrame:
    """set_id, grams and parity, the whole sets of the documents in ``chosen`` (doc_id) and of those in ``nameless`` (set_id).

    A bitmap of hashed ids passes the chosen documents and few others on to the join. Only
    documents without an id are looked up by their set.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    words = chosen.select(place.alias("p")).groupBy(F.floor(F.col("p") / 64).cast("int").alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("p") % 64).cast("int"))).alias("bits")).toPandas()
    bitmap = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    bitmap[words["word"].to_numpy(dtype=np.int64)] = words["bits"]
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    @F.pandas_udf("boolean")
    def passes(places: pd.Series) -> pd.Series:
        at = places.to_numpy(dtype=np.int64)
        return pd.Series((shared.value[at // 64] >> (at % 64)) & 1 == 1)

    def build(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            sets = [shingles(word_hashes(text))[0] for text in part["text"]]
            yield pd.DataFrame({"set_id": [_set_id(g) for g in sets], "grams": [g.view(np.int64) for g in sets],
                                "parity": [_parity(g, LONG_SIGNATURE) for g in sets]})

    kind = "set_id long, grams array<long>, parity array<long>"
    texts = docs.select("doc_id", "text").where(passes(place)).join(chosen, "doc_id", "left_semi").select("text")
    others = docs.where("doc_id IS NULL").select("text").mapInPandas(build, kind).join(nameless, "set_id", "left_semi")
    return staged(texts.mapInPandas(build, kind).unionByName(others.dropDuplicates(["set_id"])), "sets")


def _may_link(a: str, b: str, threshold: int) -> Column:
    """Length, positional and suffix filters for two postings that share a head's shingle."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    needed = F.ceil(threshold * (n + m) / (100 + threshold) - 1e-9)
    # Every bit that differs stands for a shingle that only one of both has.
    differ = sum((F.bit_count(F.get(F.col(f"{a}.bits"), F.lit(k)).bitwiseXOR(F.get(F.col(f"{b}.bits"), F.lit(k))))
                  for k in range(SIGNATURE)), F.lit(0))
    return ((F.least(n, m) * 100 >= F.greatest(n, m) * threshold)
            & (F.least(n - F.col(f"{a}.at"), m - F.col(f"{b}.at")) >= needed)
            & (differ <= n + m - 2 * needed))


def _verified(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """Those of ``pairs`` (a, b) that reach the threshold, by their whole sets.

    The long signatures are compared first, since they are far smaller than the sets.
    """
    side = lambda of, value: sets.select(F.col("set_id").alias(of), F.col(value).alias(f"{value}_{of}"), F.size("grams").alias(f"n_{of}"))
    total = F.col("n_a") + F.col("n_b")
    differ = F.aggregate(F.zip_with("parity_a", "parity_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    close = staged(pairs.join(side("a", "parity"), "a").join(side("b", "parity"), "b").where(
        differ * (100 + threshold) <= total * (100 - threshold)).select("a", "b").distinct(), "close")
    both = F.size(F.array_intersect("grams_a", "grams_b"))
    return staged(close.join(side("a", "grams"), "a").join(side("b", "grams"), "b").where(
        both * 100 >= threshold * (total - both)).select("a", "b"), "links", close)


def near_copies(docs: DataFrame, threshold: int = 80) -> DataFrame:
    """Groups of documents whose word 5-gram sets reach a Jaccard similarity of ``threshold`` percent.

    Equal sets are one node. Nodes that share a shingle of their heads are candidates. First
    each is compared with one drawn node per shingle, which ties a large group of copies together
    without all its pairs. Then all candidates from different groups are compared, so
    no link between groups is missed.

    Returns per input row doc_id, n_shingles and component_id, the smallest doc_id reachable by links.
    Null and empty texts have no shingles and are linked with nothing. Sets are told apart
    by 64-bit checksums. A null doc_id is never a group's name unless it stands alone.
    Other columns are ignored.
    """
    heads = _describe(docs, threshold)
    full = heads.where("n_shingles > 0")
    by_gram = Window.partitionBy("gram")
    known = staged(full.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"),
                                              F.first("bits").alias("bits"), F.first("head").alias("head")), "known")
    postings = staged(known.select("set_id", F.posexplode("head").alias("at", "gram"))
                      .withColumn("low", F.min("set_id").over(by_gram)).withColumn("high", F.max("set_id").over(by_gram))
                      .where("low < high").select("gram", "set_id", "at"), "postings")
    posted = staged(postings.join(known.drop("head"), "set_id"), "posted", postings, known)
    # Only postings with a candidate that passes the filters matter; one such candidate is enough here.
    matched = (F.col("one.gram") == F.col("two.gram")) & (F.col("one.set_id") != F.col("two.set_id")) & _may_link("one", "two", threshold)
    posted = staged(posted.alias("one").join(posted.alias("two"), matched, "left_semi"), "passed", posted)
    sets = _full_sets(docs, posted.select("doc_id").distinct(), posted.where("doc_id IS NULL").select("set_id").distinct())

    node = F.struct(F.xxhash64("gram", "set_id").alias("draw"), "set_id", "at", "n", "bits")
    pair = (F.least("one.set_id", "two.set_id").alias("a"), F.greatest("one.set_id", "two.set_id").alias("b"))
    first = (posted.select(F.struct("set_id", "at", "n", "bits").alias("one"), F.min(node).over(by_gram).alias("two"))
             .where((F.col("one.set_id") != F.col("two.set_id")) & _may_link("one", "two", threshold)).select(*pair).distinct())
    links = _verified(first, sets, threshold)
    groups = staged(linked_groups(links), "groups")

    tied = (posted.drop("doc_id").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
            .withColumn("grp", F.coalesce("component_id", "set_id")).drop("component_id")
            .withColumn("low", F.min("grp").over(by_gram)).withColumn("high", F.max("grp").over(by_gram))
            .where("low < high").drop("low", "high"))
    apart = (tied.alias("one").join(tied.alias("two"), (F.col("one.gram") == F.col("two.gram"))
                                    & (F.col("one.grp") < F.col("two.grp")) & _may_link("one", "two", threshold))
             .select(*pair).distinct())
    more = _verified(apart, sets, threshold)
    if not more.isEmpty():
        groups = staged(linked_groups(groups.select(F.col("node").alias("a"), F.col("component_id").alias("b")).union(more)), "groups")

    named = heads.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "set_id")).alias("grp"))
    first_id = named.where("grp is not null").groupBy("grp").agg(F.min("doc_id").alias("component_id"))
    return named.join(first_id, "grp", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_near_copy(docs: DataFrame, threshold: int = 80) -> DataFrame:
    """``docs``, all columns kept, with the smallest doc_id of each group of near copies."""
    go = near_copies(docs, threshold).where("doc_id != component_id").select(F.col("doc_id").alias("_id"))
    return docs.alias("all").join(go.alias("go"), F.col("all.doc_id") == F.col("go._id"), "left_anti")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all documents."""
    return near_copies(documents(spark, data_dir))
