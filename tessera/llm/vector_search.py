"""Near copies of embeddings: inverted lists with product-quantised residuals and an exact rerank."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import linked_groups, staged

#: Vectors that the index is fitted on, at most. Every vector is indexed.
FIT_ON = 20_000
#: Coarse centres, at most. Each has an inverted list, and centres that are near copies share one.
LISTS = 256
#: Nearest lists that each vector is compared with.
PROBES = 8
#: Parts of a residual, and codes per part.
PARTS, CODES = 8, 64
#: Vectors of a list, and of those that search it, in one task's block.
BLOCK = 4096
STEP = 512


def _means(rows: np.ndarray, count: int, draw: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """Centres of at most ``count`` clusters of ``rows``."""
    centres = rows[draw.choice(len(rows), min(count, len(rows)), replace=False)].copy()
    for _ in range(rounds):
        near = _nearest(rows, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, rows)
        sizes = np.bincount(near, minlength=len(centres))
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(1) - 2 * rows @ centres.T).argmin(1)


def unit_rows(vectors) -> np.ndarray:
    rows = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _shared_lists(centres: np.ndarray, least: float) -> np.ndarray:
    """The list of each centre: one for all that are tied by cosines of at least ``least``.

    A large group of similar vectors attracts many centres, and its links run between all of them.
    """
    unit = centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    tied = unit @ unit.T >= least
    np.fill_diagonal(tied, True)
    label = np.arange(len(centres))
    while True:
        lower = np.where(tied, label, len(centres)).min(1)
        if (lower == label).all():
            return np.unique(label, return_inverse=True)[1]
        label = lower


@dataclass(frozen=True)
class Quantiser:
    """Coarse centres, the list of each, the middle of each list, and code books for each part of what is left of a vector."""

    centres: np.ndarray
    lists: np.ndarray
    middles: np.ndarray
    books: list[np.ndarray]
    cuts: list[int]

    @classmethod
    def fit(cls, rows: np.ndarray, count: int, least: float, seed: int = 9) -> Quantiser:
        draw = np.random.default_rng(seed)
        centres = _means(rows, count, draw)
        lists = _shared_lists(centres, least)
        middles = np.stack([centres[lists == at].mean(0) for at in range(lists.max() + 1)])
        left = rows - middles[lists[_nearest(rows, centres)]]
        cuts = np.linspace(0, rows.shape[1], min(PARTS, rows.shape[1]) + 1).astype(int).tolist()
        return cls(centres, lists, middles, [_means(left[:, a:b], CODES, draw) for a, b in zip(cuts, cuts[1:])], cuts)

    def route(self, rows: np.ndarray, probes: int) -> list[list[int]]:
        """The ``probes`` nearest lists of each row by their nearest centres, its own list first."""
        away = (self.centres ** 2).sum(1) - 2 * rows @ self.centres.T
        nearest = np.full((len(rows), len(self.middles)), np.inf)
        for centre, at in enumerate(self.lists):
            nearest[:, at] = np.minimum(nearest[:, at], away[:, centre])
        return np.argsort(nearest, axis=1, kind="stable")[:, :probes].tolist()

    def encode(self, rows: np.ndarray, at: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes of rows in list ``at``, and how far each row is from what its codes stand for."""
        left = rows - self.middles[at]
        codes = np.column_stack([_nearest(left[:, a:b], book) for a, b, book in zip(self.cuts, self.cuts[1:], self.books)])
        known = np.hstack([book[codes[:, k]] for k, book in enumerate(self.books)])
        return codes, np.linalg.norm(left - known, axis=1)

    def estimate(self, queries: np.ndarray, codes: np.ndarray, at: int) -> np.ndarray:
        """Cosines of whole queries with coded rows, added up from one table per part."""
        total = np.repeat((queries @ self.middles[at])[:, None], len(codes), axis=1)
        for k, (a, b, book) in enumerate(zip(self.cuts, self.cuts[1:], self.books)):
            total += (queries[:, a:b] @ book.T)[:, codes[:, k]]
        return total


def _search(quantiser: Quantiser, at: int, stored: pd.DataFrame, asking: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links between ``asking`` and ``stored`` vectors of list ``at``: node, links found, and a node of its group.

    An estimate is off by no more than the coding error of the stored vector, so no pair that
    reaches ``least`` is lost before the exact cosine is taken. A stored vector that does not search
    the list of the one that asks cannot find their link itself, so it is counted for both here.
    """
    rows, ids = unit_rows(stored["vector"]), stored["node"].to_numpy()
    copies = stored["copies"].to_numpy()
    codes, error = quantiser.encode(rows, at)
    searches = np.zeros((len(stored), len(quantiser.middles)), dtype=bool)
    for row, lists in enumerate(stored["lists"]):
        searches[row, lists] = True
    found = []
    for first in range(0, len(asking), STEP):
        some = asking.iloc[first: first + STEP]
        queries, names = unit_rows(some["vector"]), some["node"].to_numpy()
        near = quantiser.estimate(queries, codes, at) + error >= least - 1e-9
        picked = np.flatnonzero(near.any(0))
        if not len(picked):
            continue
        linked = near[:, picked] & (queries @ rows[picked].T >= least) & (names[:, None] != ids[picked])
        some_rows, some_cols = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
        if not len(some_rows):
            continue
        linked, picked = linked[np.ix_(some_rows, some_cols)], picked[some_cols]
        homes, weights = (some[c].to_numpy()[some_rows] for c in ("home", "copies"))
        unseen = linked & ~searches[picked][:, homes].T
        label = np.arange(len(picked))
        while True:
            row = np.where(linked, label, len(picked)).min(1)
            lower = np.minimum(label, np.where(linked, row[:, None], len(picked)).min(0))
            if (lower == label).all():
                break
            label = lower
        found.append(pd.DataFrame({"node": names[some_rows], "links": linked @ copies[picked], "other": ids[picked][row]}))
        found.append(pd.DataFrame({"node": ids[picked], "links": weights @ unseen, "other": ids[picked][label]}))
    return pd.concat(found) if found else pd.DataFrame({"node": [], "links": [], "other": []}, dtype="int64")


def near_vectors(vectors: DataFrame, least: float = 0.9, probes: int = PROBES) -> DataFrame:
    """Links between vectors (vec_id, embedding) with a cosine of at least ``least``.

    Equal vectors are one node that counts all its copies. Lists of any size are searched in
    blocks, and a block returns link counts and a few ties instead of pairs.

    Returns per input row vec_id, n_links (other vectors linked directly), component_id (smallest
    vec_id reachable by links) and kept (vec_id = component_id). Vectors that are null,
    zero, not of the usual length or hold null or non-finite components link with nothing,
    and neither do rows without vec_id. Other columns are ignored.
    """
    spark = vectors.sparkSession
    given = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    sound = (F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
             & F.coalesce(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))
             & F.coalesce(F.exists("vector", lambda x: x != 0), F.lit(False)))
    rows = staged(given.withColumn("sound", sound).withColumn("length", F.size("vector")), "vectors")
    usual = rows.where("sound").groupBy("length").count().orderBy(F.desc("count"), "length").first()
    if usual is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    usable = F.col("sound") & (F.col("length") == usual["length"])
    nodes = staged(rows.where(usable).groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "nodes")
    total = nodes.count()
    drawn = nodes.where(F.pmod(F.xxhash64("node", F.lit("fit")), F.lit(1 << 20)) < min(1.0, FIT_ON / total) * (1 << 20))
    sample = [r.vector for r in drawn.select("vector", "node").sort("node").collect()] or [nodes.first().vector]
    quantiser = spark.sparkContext.broadcast(Quantiser.fit(unit_rows(sample), min(LISTS, max(1, round(total ** 0.5))), least))

    def route(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for first in range(0, len(part), STEP * 4):
                some = part.iloc[first: first + STEP * 4]
                yield some.assign(lists=quantiser.value.route(unit_rows(some["vector"]), probes))

    routed = staged(nodes.select("node", "copies", "vector").mapInPandas(
        route, "node long, copies long, vector array<double>, lists array<int>"), "routed")
    # Both sides of a list are cut into blocks by hash; every pair of blocks meets once.
    sizes = (routed.select(F.posexplode("lists").alias("place", "list")).groupBy("list")
             .agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("asking_blocks"),
                  F.greatest(F.lit(1), F.ceil(F.count_if(F.col("place") == 0) / BLOCK).cast("int")).alias("stored_blocks")))
    cut = lambda blocks, salt: F.pmod(F.xxhash64("node", F.lit(salt)), F.col(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    stored = (routed.withColumn("list", F.get("lists", F.lit(0))).join(sizes, "list")
              .withColumn("s", cut("stored_blocks", 1)).withColumn("a", every("asking_blocks")))
    asking = (routed.withColumn("home", F.get("lists", F.lit(0))).withColumn("list", F.explode("lists")).join(sizes, "list")
              .withColumn("a", cut("asking_blocks", 2)).withColumn("s", every("stored_blocks")))

    def block(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"node": [], "links": [], "other": []}, dtype="int64")
        return _search(quantiser.value, int(key[0]), left, right, least)

    columns = lambda own: [F.col(c).alias(c) for c in ("list", "s", "a", "node", "copies", "vector", own)]
    found = staged(stored.select(*columns("lists")).groupBy("list", "s", "a").cogroup(asking.select(*columns("home")).groupBy("list", "s", "a"))
                   .applyInPandas(block, "node long, links long, other long"), "found")
    groups = linked_groups(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    counted = (nodes.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
               .join(groups, "node", "left")
               .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                       F.coalesce("component_id", "node").alias("group")))
    linked = rows.where(usable).join(counted, "vector").select("vec_id", F.col("links").alias("n_links"), F.col("group").alias("component_id"))
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all embeddings."""
    return near_vectors(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"))
