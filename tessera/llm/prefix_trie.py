"""The prefix trie of conversations: which of them begin alike, for how many turns, and what sharing saves.

Conversations are sorted by their turns, so that all that begin with the same
turns stand together. ``lcp`` counts the turns that each shares with the one
before it. A prefix of d turns then belongs to the longest run around it in which no such count is
below d. A sparse table of range minima finds both ends of that run by binary search,
for each prefix on its own. The sorted list is cut into blocks; a prefix that
crosses blocks is summed up over them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import staged

#: Conversations that one task handles at a time, on average.
BLOCK = 20_000


def _sparse(values: np.ndarray) -> list[np.ndarray]:
    """Minima of all runs of 1, 2, 4 … values, by where they begin."""
    table, step = [values], 1
    while 2 * step <= len(values):
        table.append(np.minimum(table[-1][:-step], table[-1][step:]))
        step *= 2
    return table


def _reach(table: list[np.ndarray], at: np.ndarray, least: np.ndarray) -> np.ndarray:
    """How far each position can move right while all values it passes are at least ``least``."""
    at = at.copy()
    for k in range(len(table) - 1, -1, -1):
        inside = at < len(table[k])
        inside[inside] = table[k][at[inside]] >= least[inside]
        at[inside] += 1 << k
    return at


def _shared(a, b) -> int:
    """Turns that two paths share from their start on; equal places mean that all before are equal too."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[middle - 1] == b[middle - 1] else (low, middle - 1)
    return low


NODE = "node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


def _block_nodes(convs: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
    """The prefixes of a block: their members, children, leaves and savings inside it."""
    convs = convs.iloc[sorted(range(len(convs)), key=lambda i: (list(convs["path"].iloc[i]), convs["conv_id"].iloc[i]))]
    paths, n = convs["path"].tolist(), len(convs)
    before, after = edges["before"].iloc[0], edges["after"].iloc[0]
    lcp = np.array([-1 if before is None else _shared(before, paths[0]), *(map(_shared, paths, paths[1:])),
                    -1 if after is None else _shared(paths[-1], after)])
    size = np.array([len(p) for p in paths])
    # Tokens up to each depth, all conversations in one list.
    sums = [np.concatenate([[0], np.cumsum(np.asarray(b, dtype=np.int64))]) for b in convs["bytes"]]
    base, upto = np.concatenate([[0], np.cumsum(size + 1)])[:-1], np.concatenate(sums)
    total = upto[base + size]

    # Every prefix is a candidate where it first stands in the block.
    least = lcp[:-1] + 1
    least[0] = 0
    count = size - least + 1
    first = np.cumsum(count) - count
    conv = np.repeat(np.arange(n), count)
    depth = np.arange(len(conv)) - np.repeat(first - least, count)
    ahead, back = _sparse(lcp[1:-1]), _sparse(lcp[1:-1][::-1])
    left, right = n - 1 - _reach(back, n - 1 - conv, depth), _reach(ahead, conv, depth)

    running = lambda values: np.concatenate([[0], np.cumsum(values)])
    members = right - left + 1
    spent = running(total)
    above = upto[base[left] + np.maximum(depth - 1, 0)]
    fresh = running(total - upto[base + np.maximum(lcp[:-1], 0)])
    once = fresh[right + 1] - fresh[left + 1] + total[left] - upto[base[left] + np.maximum(np.maximum(lcp[left], depth - 1), 0)]
    saved = spent[right + 1] - spent[left] - members * above - once
    leaves = running(lcp[1:] < size)
    lowest = _sparse(convs["conv_id"].to_numpy())
    level = np.frexp(members)[1] - 1
    smallest = np.array([min(lowest[k][a], lowest[k][b - (1 << k) + 1]) for k, a, b in zip(level, left, right)])

    # A prefix that no earlier block holds is one more child of the prefix one turn shorter.
    new = np.flatnonzero((depth > lcp[conv]) & (depth > 0))
    home = n - 1 - _reach(back, n - 1 - conv[new], depth[new] - 1)
    children = np.bincount(first[home] + depth[new] - 1 - least[home], minlength=len(conv))
    node = lambda i, d: bytes(paths[i][d - 1]) if d else b""
    return pd.DataFrame({
        "node": [node(i, d) for i, d in zip(conv, depth)], "parent": [node(i, d - 1) if d else None for i, d in zip(conv, depth)],
        "depth": depth, "conv_id": smallest, "n_convs": members, "n_children": children,
        "n_leaves": leaves[right + 1] - leaves[left], "saved_tokens": saved})


def _chain(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Name every prefix of a conversation by a checksum of all its turns."""
    for part in parts:
        paths = []
        for turns in part["turns"]:
            name, path = b"", []
            for turn in turns:
                name = md5(name + turn).digest()
                path.append(name)
            paths.append(path)
        yield pd.DataFrame({"conv_id": part["conv_id"], "path": paths, "bytes": part["bytes"]})


def _ends(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A checksum of the ids that end at each node, read in order of node and id."""
    last, state = None, None
    for part in parts:
        done = []
        for node, ids in part.groupby("node", sort=False)["conv_id"]:
            text = ",".join(map(str, ids)).encode()
            if node == last:
                state.update(b"," + text)
                continue
            if last is not None:
                done.append((last, state.hexdigest()))
            last, state = node, sha256(text)
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if last is not None:
        yield pd.DataFrame([(last, state.hexdigest())], columns=["node", "ends_sha256"])


def prefix_trie(convs: DataFrame, block: int = BLOCK) -> DataFrame:
    """All prefixes of ``convs`` (conv_id, turns: array of binary checksums, bytes: array of their sizes).

    Returns per prefix conv_id (its smallest member), depth, parent_conv_id, n_convs, n_children,
    n_leaves (prefixes below it or itself that nobody continues), saved_tokens (what storing each shared
    turn once spares, below it and itself) and ends_sha256 (a checksum of the members that
    end with it, ascending and joined by commas). The root has depth 0 and holds all
    conversations, those without turns too. An empty table gives no rows.
    """
    named = staged(convs.select("conv_id", "turns", "bytes").mapInPandas(_chain, "conv_id long, path array<binary>, bytes array<long>"), "paths")
    blocks = max(1, -(-named.count() // block))
    dealt = staged(named.repartitionByRange(blocks, "path", "conv_id").withColumn("block", F.spark_partition_id()), "sorted")
    in_order = Window.orderBy("block")
    # One row per block.
    edges = (dealt.groupBy("block").agg(F.min("path").alias("low"), F.max("path").alias("high"))
             .select("block", F.lag("high").over(in_order).alias("before"), F.lead("low").over(in_order).alias("after")))
    parts = dealt.groupBy("block").cogroup(edges.groupBy("block")).applyInPandas(_block_nodes, NODE)
    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    nodes = staged(parts.groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in sums]), "trie")
    ends = (named.select(F.when(F.size("path") > 0, F.element_at("path", -1)).otherwise(F.lit(b"")).alias("node"), "conv_id")
            .repartition("node").sortWithinPartitions("node", "conv_id").mapInPandas(_ends, "node binary, ends_sha256 string"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(parents, "parent", "left").join(ends, "node", "left")
            .select("conv_id", "depth", "parent_conv_id", *sums, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def rebuilt(rows: DataFrame) -> DataFrame:
    """Conversations (conv_id, turns, bytes) that begin with turns of another one, from ``rows`` (conv_id, turn, role, text).

    Conversation c takes the first h turns of conversation c - c % 5, where h is a checksum of c
    modulo 9, and then its own turns after its first h. Turns go by their number, nulls first, and
    equal numbers by role and text. A null role or text counts as empty.
    """
    said = rows.select("conv_id", F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]).alias("t"))
    # Roles and texts leave once they are sorted: a checksum and a size stand for them.
    own = staged(said.groupBy("conv_id").agg(F.transform(F.array_sort(F.collect_list("t")), lambda t: F.struct(
        F.unhex(F.md5(F.concat(F.octet_length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]))).alias("name"),
        F.octet_length(t["text"]).cast("long").alias("bytes"))).alias("own")), "turns")
    heads = own.select(F.col("conv_id").alias("_from"), F.slice("own", 1, 8).alias("head"))
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % 9).cast("int")
    both = F.concat(F.slice(F.coalesce("head", F.slice("own", 1, 0)), F.lit(1), taken),
                    F.slice("own", taken + 1, F.greatest(F.size("own"), F.lit(1))))
    return (own.join(heads, F.col("conv_id") - F.col("conv_id") % 5 == F.col("_from"), "left")
            .select("conv_id", both.alias("t")).select("conv_id", F.col("t.name").alias("turns"), F.col("t.bytes").alias("bytes")))


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix trie of all conversations after each took over the beginning of another."""
    return prefix_trie(rebuilt(spark.read.parquet(f"{data_dir.rstrip('/')}/conversations.parquet")))
