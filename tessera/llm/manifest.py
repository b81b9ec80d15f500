"""A manifest of a corpus: a hash tree over its documents, and proofs that a document belongs to it.

A node is the SHA-256, in lower-case hex, of up to eight children's digests. Each language has a
tree over its documents, and one more tree joins the languages.

Runs of eight to the power ``LEVELS`` nodes make a block, which one task climbs. There
every parent keeps a copy of its hash state before each child slot. To fold a
changed document, the state before its slot takes in the new digest and the siblings to its right. What
lies above a block is the same for all its documents and reaches the task once.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import documents, staged
from tessera.operators.ordering import sequence_numbers

#: Children of a node, and levels that one task climbs.
FAN_OUT, LEVELS = 8, 4

PATH = "array<struct<slot: int, siblings: array<string>>>"


def _digest(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


class Slots:
    """The hash states that the parents of one level keep, and the siblings at each slot."""

    def __init__(self, digests: list[str]):
        self.before, self.after, self.others = [], [], []
        for at in range(0, len(digests), FAN_OUT):
            run, state = digests[at: at + FAN_OUT], sha256()
            for slot, digest in enumerate(run):
                self.before.append(state.copy())
                self.after.append("".join(run[slot + 1:]).encode())
                self.others.append("".join(run[:slot] + run[slot + 1:]).encode())
                state.update(digest.encode())

    def fold(self, place: int, digest: str) -> str:
        """The parent's digest with ``digest`` at this place."""
        state = self.before[place].copy()
        state.update(digest.encode() + self.after[place])
        return state.hexdigest()


@dataclass(frozen=True)
class Blocks:
    """What tasks do with blocks that are ``levels`` levels high."""

    levels: int = LEVELS

    @property
    def size(self) -> int:
        return FAN_OUT ** self.levels

    def climb(self, digests: list[str], count: int) -> list[list[str]]:
        """All levels of a block, whose level holds ``count`` nodes in the whole tree."""
        levels = [digests]
        while count > 1 and len(levels) <= self.levels:
            levels.append([_digest(levels[-1][at: at + FAN_OUT]) for at in range(0, len(levels[-1]), FAN_OUT)])
            count = -(-count // FAN_OUT)
        return levels

    def root(self, nodes: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("place")
        root = self.climb(nodes["digest"].tolist(), int(nodes["count"].iloc[0]))[-1][0]
        return pd.DataFrame({"tree": nodes["tree"].iloc[:1], "place": int(nodes["place"].iloc[0]) // self.size,
                             "count": -(-int(nodes["count"].iloc[0]) // self.size), "digest": root})

    def paths(self, nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        """The way from every node of a block to the root: its slot and siblings at each level."""
        nodes = nodes.sort_values("place")
        levels, paths = self.climb(nodes["digest"].tolist(), int(nodes["count"].iloc[0])), []
        higher = [{"slot": int(p["slot"]), "siblings": list(p["siblings"])} for p in above["path"].iloc[0]]
        for place in range(len(nodes)):
            path = []
            for level in levels[:-1]:
                slot, at = place % FAN_OUT, place // FAN_OUT * FAN_OUT
                run = level[at: at + FAN_OUT]
                path.append({"slot": slot, "siblings": run[:slot] + run[slot + 1:]})
                place //= FAN_OUT
            paths.append(path + higher)
        return nodes[["tree", "place"]].assign(path=paths)

    def prove(self, leaves: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        """The proof of every leaf of a block, and the root that its ``told`` digest leads to."""
        leaves = leaves.sort_values("place")
        slots = [Slots(level) for level in self.climb(leaves["digest"].tolist(), int(leaves["count"].iloc[0]))[:-1]]
        higher = []
        for step in above["path"].iloc[0]:
            left, right = "".join(step["siblings"][: step["slot"]]).encode(), "".join(step["siblings"][step["slot"]:]).encode()
            higher.append((sha256(left), right, left + right))
        proofs, roots = [], []
        for place, digest in enumerate(leaves["told"]):
            proof = sha256()
            for level in slots:
                proof.update(level.others[place])
                digest = level.fold(place, digest)
                place //= FAN_OUT
            for state, right, others in higher:
                proof.update(others)
                state = state.copy()
                state.update(digest.encode() + right)
                digest = state.hexdigest()
            proofs.append(proof.hexdigest())
            roots.append(digest)
        return pd.DataFrame({"doc_id": leaves["doc_id"], "tree": leaves["tree"], "leaf": leaves["digest"],
                             "proof_sha256": proofs, "folded_root": roots})

    def stages(self, nodes: DataFrame) -> list[DataFrame]:
        """``nodes`` (tree, place, count, digest) and the roots of their blocks, until every tree has one node."""
        stages, kind = [nodes], nodes.schema["tree"].dataType.simpleString()
        while (stages[-1].agg(F.max("count")).first()[0] or 0) > 1:
            roots = self._dealt(stages[-1].select("tree", "place", "count", "digest"), F.col("place")).applyInPandas(
                lambda block: self.root(block), f"tree {kind}, place long, count long, digest string")
            stages.append(staged(roots, "nodes"))
        return stages

    def down(self, stages: list[DataFrame], above: DataFrame) -> DataFrame:
        """(tree, place, path) of the lowest of ``stages``; ``above`` has those of the tops."""
        kind = above.schema["tree"].dataType.simpleString()
        for nodes in reversed(stages[:-1]):
            above = staged(self.beside(nodes.select("tree", "place", "count", "digest"), above)
                           .applyInPandas(lambda block, path: self.paths(block, path), f"tree {kind}, place long, path {PATH}"), "paths")
        return above

    def _dealt(self, nodes: DataFrame, place: Column):
        return nodes.groupBy("tree", F.floor(place / self.size).alias("_block"))

    def beside(self, nodes: DataFrame, above: DataFrame):
        """The nodes of each block with the one path of their block's root."""
        return self._dealt(nodes, F.col("place")).cogroup(above.groupBy("tree", F.col("place").alias("_block")))


def field(name: str, value: Column | None = None) -> Column:
    """A value as the tree hashes it: its length in bytes, a colon and itself; a dash for null."""
    text = (F.col(name) if value is None else value).cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def manifest(docs: DataFrame, told: Column | None = None, levels: int = LEVELS) -> DataFrame:
    """The hash tree over ``docs`` and each document's proof.

    A leaf hashes doc_id, source, lang, n_chars and text. ``told`` is the text to verify each document
    with, by default its own. Returns per row doc_id, leaf, subroot (of its language), root, proof_sha256 (a
    checksum of all siblings on the way up), folded_root (the root that ``told`` leads to) and
    verified (whether it is the root).

    Rows with equal doc_id, or none, are leaves of their own, ordered by their digests. A null language
    has a tree as well. An empty table gives no rows. Other columns are ignored.
    """
    blocks = Blocks(levels)
    head = [field(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf = lambda text: F.sha2(F.concat(*head, text), 256)
    leaves = docs.select("doc_id", F.col("lang").alias("tree"), leaf(field("text")).alias("digest"),
                         leaf(field("text", told)).alias("told"))
    numbered = staged(sequence_numbers(staged(leaves, "leaves"), [F.col("tree"), F.col("doc_id"), F.col("digest")], "at", start=0), "numbered")
    trees = numbered.groupBy("tree").agg(F.min("at").alias("_first"), F.count("*").alias("count"))
    placed = staged(numbered.join(trees.withColumnRenamed("tree", "_tree"), F.col("tree").eqNullSafe(F.col("_tree")))
                    .select("doc_id", "tree", (F.col("at") - F.col("_first")).alias("place"), "count", "digest", "told"), "placed")
    stages = blocks.stages(placed)
    tops = staged(sequence_numbers(stages[-1].select("tree", F.col("digest").alias("subroot")), [F.col("tree")], "place", start=0), "tops")
    size = tops.count()
    joined = blocks.stages(tops.select(F.lit(0).alias("tree"), "place", F.lit(size).cast("long").alias("count"), F.col("subroot").alias("digest")))
    end = joined[-1].select("tree", "place", F.array().cast(PATH).alias("path"))
    ways = blocks.down(joined, end).select("place", "path").join(tops, "place").select("tree", F.lit(0).cast("long").alias("place"), "path")
    proofs = (blocks.beside(placed, blocks.down(stages[1:] or stages, ways))
              .applyInPandas(lambda block, path: blocks.prove(block, path), "doc_id long, tree string, leaf string, proof_sha256 string, folded_root string"))
    root = joined[-1].first()
    named = tops.select(F.col("tree").alias("_tree"), "subroot", F.lit(root and root.digest).cast("string").alias("root"))
    return (proofs.join(named, F.col("tree").eqNullSafe(F.col("_tree")))
            .select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))


def document_manifest(spark: SparkSession, data_dir: str, levels: int = LEVELS) -> DataFrame:
    """The manifest of all documents, verified against copies of which a third, by a checksum of the id, lost their capitals."""
    docs = documents(spark, data_dir)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return manifest(docs, F.when(changed, lower).otherwise(F.col("text")), levels)
