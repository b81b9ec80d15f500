"""The conversation trie and the hash tree against direct definitions, and toxicity against held-out labels."""

import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pytest

from tessera.llm import manifest, prefix_trie, toxicity


def _rows(spark, data, name):
    return [r.asDict() for r in spark.read.parquet(f"{data}/{name}.parquet").collect()]


def plain_trie(convs):
    """Every prefix with its members, by definition: ``convs`` maps an id to its list of (role, text)."""
    members, ends = {}, {}
    for conv, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), set()).add(conv)
        ends.setdefault(tuple(turns), []).append(conv)
    children, leaves, saved = {}, dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for node in members:
        if node:
            children[node[:-1]] = children.get(node[:-1], 0) + 1
    for node, held in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(held) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted((min(held), len(node), min(members[node[:-1]]) if node else -1, len(held), children.get(node, 0), leaves[node], saved[node],
                   sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()) for node, held in members.items())


@pytest.mark.parametrize("folder,block", [("sf0.01", 20_000), ("sf0.01", 7), ("odd", 3)])
def test_trie_holds_every_prefix(spark, data_root, folder, block):
    data = f"{data_root}/{folder}"
    own = {}
    for r in _rows(spark, data, "conversations"):
        own.setdefault(r["conv_id"], []).append((r["turn"] is not None, r["turn"] or 0, (r["role"] or "", r["text"] or "")))
    own = {c: [t[2] for t in sorted(turns)] for c, turns in own.items()}
    taken = {c: zlib.crc32(str(c).encode()) % 9 for c in own}
    convs = {c: own.get(c - c % 5, [])[:taken[c]] + turns[taken[c]:] for c, turns in own.items()}
    rows = spark.read.parquet(f"{data}/conversations.parquet")
    got = prefix_trie.prefix_trie(prefix_trie.rebuilt(rows), block).collect()
    assert sorted((*r[:2], -1 if r[2] is None else r[2], *r[3:]) for r in map(tuple, got)) == plain_trie(convs)


def test_trie_of_odd_conversations(spark):
    """Conversations made up for the test: none, one without turns, repeated ones and prefixes of others."""
    kind = "conv_id long, turns array<binary>, bytes array<long>"
    assert prefix_trie.prefix_trie(spark.createDataFrame([], kind)).count() == 0
    texts = {1: "", 2: "ab", 3: "ab", 4: "abc", 5: "b", 6: "a" * 300, 7: "a" * 299 + "b"}
    rows = [(c, [bytearray(t.encode()) for t in text], [1] * len(text)) for c, text in texts.items()]
    want = plain_trie({c: [("", t) for t in text] for c, text in texts.items()})
    for block in (1, 3, 100):
        got = prefix_trie.prefix_trie(spark.createDataFrame(rows, kind), block).collect()
        assert sorted((*r[:2], -1 if r[2] is None else r[2], *r[3:]) for r in map(tuple, got)) == want


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row, text):
    values = (row["doc_id"], row["source"], row["lang"], row["n_chars"], text)
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][i: i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def plain_manifest(rows, told):
    """Each document's row of the manifest, walking the whole tree again for it."""
    langs = sorted({r["lang"] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted((r for r in rows if r["lang"] == lang), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, _leaf(r, r["text"])))
        trees[lang] = own, _levels([_leaf(r, r["text"]) for r in own])
    top = _levels([trees[lang][1][-1][0] for lang in langs])
    out = []
    for n, lang in enumerate(langs):
        for at, row in enumerate(trees[lang][0]):
            digest, proof = _leaf(row, told(row)), ""
            for levels, place in ((trees[lang][1], at), (top, n)):
                for level in levels[:-1]:
                    start, slot = place // 8 * 8, place % 8
                    run = level[start: start + 8]
                    proof += "".join(run[:slot] + run[slot + 1:])
                    digest, place = _hash(*run[:slot], digest, *run[slot + 1:]), place // 8
            out.append((row["doc_id"], _leaf(row, row["text"]), trees[lang][1][-1][0], top[-1][0], _hash(proof), digest, digest == top[-1][0]))
    return sorted(out, key=repr)


LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.mark.parametrize("folder,levels", [("sf0.01", 4), ("sf0.01", 1), ("odd", 2)])
def test_manifest_proves_every_document(spark, data_root, folder, levels):
    # Lower blocks let a small table need several of them.
    data = f"{data_root}/{folder}"

    def told(row):
        changed = row["doc_id"] is not None and zlib.crc32(str(row["doc_id"]).encode()) % 3 == 0
        return row["text"].translate(LOWER) if changed and row["text"] else row["text"]

    got = manifest.document_manifest(spark, data, levels).collect()
    assert sorted(map(tuple, got), key=repr) == plain_manifest(_rows(spark, data, "documents"), told)
    assert {r.verified for r in got} == {True, False}


def test_manifest_of_odd_tables(spark):
    """Documents made up for the test: none, one alone, and repeated rows without an id or a language."""
    kind = "doc_id long, source string, lang string, n_chars int, text string, digest string, place int"
    assert manifest.manifest(spark.createDataFrame([], kind)).count() == 0
    for rows in ([(1, None, "en", 2, "é", "x", 1)],
                 [(None, "a", None, None, None, "x", 1)] * 3 + [(7, "a", None, 0, "", "x", 1), (7, "b", "", 3, "abc", "x", 1)]):
        df = spark.createDataFrame(rows, kind)
        want = plain_manifest([r.asDict() for r in df.collect()], lambda r: r["text"])
        got = manifest.manifest(df).collect()
        assert sorted(map(tuple, got), key=repr) == want and all(r.verified for r in got)


def test_toxicity_of_held_out_documents(spark, data_root):
    data = f"{data_root}/sf0.1"
    labels = dict(duckdb.sql(f"SELECT doc_id, toxic FROM '{data}/labels.parquet' WHERE toxic IN (0, 1)").fetchall())
    rows = [r for r in toxicity.document_toxicity(spark, data).collect() if r.held_out and r.doc_id in labels]
    right = lambda value: np.mean([r.predicted == value for r in rows if labels[r.doc_id] == value])
    assert right(1) > 0.8 and right(0) > 0.93


def test_toxicity_reads_all_of_a_long_text(spark, make_docs):
    """Documents made up for the test; the word "zork" stands for an insult."""
    docs = make_docs([(n, f"the sea is calm {n} and {'zork you zork' if n % 2 else 'good'} today") for n in range(200)] + [(900, None), (901, "")])
    labels = spark.createDataFrame([(n, n % 2) for n in range(200)], "doc_id long, toxic int")
    network = toxicity.learn_toxicity(docs, labels)
    calm = "the sea is calm and good today " * 60_000
    low, null, empty, long, hidden = network.score(["the sea is calm today", None, "", calm, calm + "zork you zork " + calm])
    assert max(low, long) < 0.5 <= hidden and null == empty
    assert toxicity.learn_toxicity(docs, labels.where("toxic = 1")) is None
    assert docs.select(toxicity.toxicity_score(None).alias("s")).where("s != 0").count() == 0


def test_toxicity_slopes_match_differences():
    """The gradients of the network against small changes of its numbers, on made-up words."""
    words = toxicity.Words.read([b"one two three four", b"five", b"one six two"])
    net = toxicity.Network(1)
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    _, start, length = words.windows()
    at, there = words.at(start, length)
    which, at = np.unique(at, return_inverse=True)
    at, error = at.reshape(there.shape), np.array([0.5, -1.0, 2.0])
    run = lambda keep: net.forward(net.inputs(words, which), at, there, keep=keep)
    raw, kept = run(True)
    slopes = net.slopes(words, which, net.inputs(words, which), at, there, error, kept)
    for name in ("ahead_in", "back_state", "ahead_bias", "look", "out", "words", "letters"):
        place, slope = slopes[name] if isinstance(slopes[name], tuple) else (np.arange(len(net.p[name])), slopes[name])
        for row in range(0, len(place), max(1, len(place) // 5)):
            spot = (place[row],) if slope.ndim == 1 else (place[row], 3)
            old = net.p[name][spot]
            net.p[name][spot] = old + 0.02
            up = run(False) @ error
            net.p[name][spot] = old - 0.02
            down = run(False) @ error
            net.p[name][spot] = old
            assert (up - down) / 0.04 == pytest.approx(slope[row] if slope.ndim == 1 else slope[row, 3], abs=2e-3), (name, row)
