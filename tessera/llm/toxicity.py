"""Toxicity of texts: a bidirectional gated recurrent network with attention over overlapping windows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import documents

#: Labelled documents of each class that the network learns from, at most, and the most bytes such a text has.
DOCS_PER_CLASS, LEARNED_BYTES = 1500, 20_000
#: Words in a window, and from the start of one window to the next.
WINDOW, STRIDE = 64, 54
#: Embedded words and letter groups; others share a place with them.
PLACES = 1 << 17
#: Letters in a group, the blank before the word included.
GROUP = 5
#: Sizes of the embeddings and of each direction's state.
SIZE, STATE = 12, 16
#: How far a place of the embeddings moves for a slope of usual size.
EMBEDDING_RATE = 0.1
#: Bytes of text that the network takes in at once, which bounds memory, and by how many the pieces of a longer text overlap.
PIECE, OVERLAP = 1 << 20, 2000

_LETTERS = np.full(256, 32, dtype=np.uint8)
for _byte in [*b"abcdefghijklmnopqrstuvwxyz0123456789'", *range(128, 256)]:
    _LETTERS[_byte] = _byte
_LETTERS[65:91] = np.arange(97, 123)


@dataclass
class Words:
    """The words of some texts, and of each distinct one its place and the places of its letter groups."""

    order: np.ndarray      # the distinct word at each position
    start: np.ndarray      # where each text's words begin, and the end
    place: np.ndarray
    groups: np.ndarray
    first: np.ndarray      # where each distinct word's groups begin, and the end

    @classmethod
    def read(cls, texts: list[bytes]) -> Words:
        """Words are runs of letters, digits and apostrophes; A-Z count as a-z."""
        raw = _LETTERS[np.frombuffer(b" " + b" ".join(texts) + b" " * (GROUP + 1), dtype=np.uint8)]
        edges = np.flatnonzero(np.diff(raw != 32)) + 1
        begin, end = edges[::2], edges[1::2]
        code = np.zeros(len(raw) - GROUP + 1, dtype=np.uint64)
        for k in range(GROUP):
            code = code * np.uint64(0x9E3779B97F4A7C15) + raw[k: k + len(code)]
        code ^= code >> np.uint64(29)
        total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(code, dtype=np.uint64)])
        # A word has a group from the blank before it up to the one that ends with it.
        last = np.maximum(begin, end - GROUP + 1)
        whole, one, order = np.unique((total[last] - total[begin - 1]) * np.uint64(0xBF58476D1CE4E5B9), return_index=True, return_inverse=True)
        first = np.concatenate([[0], np.cumsum((last - begin + 1)[one])])
        at = np.repeat(begin[one] - 1 - first[:-1], np.diff(first)) + np.arange(first[-1])
        sizes = np.cumsum([1, *(len(t) + 1 for t in texts)])
        return cls(order, np.searchsorted(begin, sizes), (whole >> np.uint64(40)) % PLACES, (code[at] >> np.uint64(20)) % PLACES, first)

    def at(self, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct word at each step of each window, the number of distinct ones past its end, and where words are."""
        steps = np.arange(max(1, int(length.max(initial=1))))[:, None]
        there = steps < length
        spots = np.append(self.order, len(self.place))
        return spots[np.where(there, start + steps, len(self.order))], there.astype(np.float32)

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For all windows of all texts: the text, the first word and the number of words."""
        n = np.diff(self.start)
        count = np.maximum(1, -(-(n - WINDOW + STRIDE) // STRIDE))
        text = np.repeat(np.arange(len(n)), count)
        offset = (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * STRIDE
        return text, self.start[text] + offset, np.minimum(WINDOW, n[text] - offset)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _groups(words: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letter groups of some distinct words in one list, where each word's begin, and how many it has."""
    count = np.diff(words.first)[which]
    first = np.cumsum(count) - count
    return words.groups[np.repeat(words.first[which] - first, count) + np.arange(count.sum())], first, count


def _summed(places: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct places, and the sum of the rows of each."""
    distinct, at = np.unique(places, return_inverse=True)
    total = np.zeros((len(distinct), rows.shape[1]), dtype=np.float32)
    np.add.at(total, at, rows)
    return distinct, total


class Network:
    """Word and letter inputs, one gated recurrent layer in each direction, attention and a logistic output."""

    def __init__(self, seed: int = 11):
        draw = np.random.default_rng(seed)
        normal = lambda scale, *shape: draw.normal(0, scale, shape).astype(np.float32)
        self.p = {"words": normal(0.01, PLACES, SIZE), "letters": normal(0.01, PLACES, SIZE), "look": normal(0.1, 2 * STATE),
                  "out": normal(0.3, 2 * STATE), "level": np.zeros(1, dtype=np.float32)}
        for side in ("ahead", "back"):
            self.p |= {f"{side}_in": normal(0.5, 2 * SIZE, 3 * STATE), f"{side}_state": normal(0.2, STATE, 3 * STATE),
                       f"{side}_bias": np.zeros(3 * STATE, dtype=np.float32)}
        self.threshold, self.spread = 0.0, 1.0

    def inputs(self, words: Words, which: np.ndarray) -> np.ndarray:
        """One row per distinct word in ``which``: its embedding, and the mean of its letter groups' ones; zeros past the last."""
        rows = np.zeros((len(which), 2 * SIZE), dtype=np.float32)
        which = which[which < len(words.place)]
        if len(which):
            groups, first, count = _groups(words, which)
            rows[: len(which), :SIZE] = self.p["words"][words.place[which]]
            rows[: len(which), SIZE:] = np.add.reduceat(self.p["letters"][groups], first) / count[:, None]
        return rows

    def forward(self, rows: np.ndarray, at: np.ndarray, there: np.ndarray, keep: bool = False):
        """The raw output of each window of ``rows``, and with ``keep`` all that learning needs."""
        steps, size = at.shape
        states, trail = np.zeros((steps, size, 2 * STATE), dtype=np.float32), {}
        for side, half, order in (("ahead", slice(0, STATE), range(steps)), ("back", slice(STATE, None), range(steps - 1, -1, -1))):
            given = rows @ self.p[f"{side}_in"] + self.p[f"{side}_bias"]
            state, seen = np.zeros((size, STATE), dtype=np.float32), []
            for t in order:
                x, h = given[at[t]], state @ self.p[f"{side}_state"]
                gates = _sigmoid(x[:, :2 * STATE] + h[:, :2 * STATE])
                stay, reset = gates[:, :STATE], gates[:, STATE:]
                new = np.tanh(x[:, 2 * STATE:] + reset * h[:, 2 * STATE:])
                move = (1 - stay) * there[t, :, None]
                if keep:
                    seen.append((t, state, stay, reset, new, h[:, 2 * STATE:]))
                state = state + move * (new - state)
                states[t, :, half] = state
            trail[side] = seen
        look = np.where(there > 0, states @ self.p["look"], np.float32(-1e9))
        share = np.exp(look - look.max(axis=0)) * there
        share /= np.maximum(share.sum(axis=0), 1e-9)
        pooled = np.einsum("tb,tbh->bh", share, states)
        raw = pooled @ self.p["out"] + self.p["level"][0]
        return (raw, (states, trail, share, pooled)) if keep else raw

    def slopes(self, words: Words, which: np.ndarray, rows: np.ndarray, at: np.ndarray, there: np.ndarray, error: np.ndarray, kept) -> dict:
        """Gradients of the loss, given its slope ``error`` at the raw outputs; ``rows`` are the inputs of ``which``."""
        states, trail, share, pooled = kept
        g = {"out": error @ pooled, "level": np.array([error.sum()])}
        to_pooled = error[:, None] * self.p["out"]
        to_share = np.einsum("bh,tbh->tb", to_pooled, states)
        to_look = share * (to_share - (share * to_share).sum(axis=0))
        g["look"] = np.einsum("tb,tbh->h", to_look, states)
        to_states = share[:, :, None] * to_pooled + to_look[:, :, None] * self.p["look"]
        to_rows = np.zeros_like(rows)
        for side, half in (("ahead", slice(0, STATE)), ("back", slice(STATE, None))):
            inner, u = self.p[f"{side}_in"], self.p[f"{side}_state"]
            g |= {f"{side}_in": np.zeros_like(inner), f"{side}_state": np.zeros_like(u), f"{side}_bias": np.zeros(3 * STATE)}
            carried = np.zeros((len(error), STATE), dtype=np.float32)
            for t, state, stay, reset, new, h in reversed(trail[side]):
                carried = carried + to_states[t, :, half]
                real = there[t, :, None]
                to_new = carried * (1 - stay) * real * (1 - new ** 2)
                to_stay = carried * (state - new) * real * stay * (1 - stay)
                to_reset = to_new * h * reset * (1 - reset)
                to_x = np.concatenate([to_stay, to_reset, to_new], axis=1)
                to_h = np.concatenate([to_stay, to_reset, to_new * reset], axis=1)
                carried = carried * (1 - (1 - stay) * real) + to_h @ u.T
                g[f"{side}_state"] += state.T @ to_h
                g[f"{side}_in"] += rows[at[t]].T @ to_x
                g[f"{side}_bias"] += to_x.sum(axis=0)
                np.add.at(to_rows, at[t], to_x @ inner.T)
        which = which[which < len(words.place)]
        groups, _, count = _groups(words, which)
        return g | {"words": _summed(words.place[which], to_rows[: len(which), :SIZE]),
                    "letters": _summed(groups, np.repeat(to_rows[: len(which), SIZE:] / count[:, None], count, axis=0))}

    def strongest(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text the highest raw output of all its windows, and that window's first word and length."""
        text, start, length = words.windows()
        rows, raw = self.inputs(words, np.arange(len(words.place) + 1)), np.zeros(len(text), dtype=np.float32)
        for some in np.array_split(np.argsort(length, kind="stable"), -(-len(text) // 512)):
            raw[some] = self.forward(rows, *words.at(start[some], length[some]))
        order = np.lexsort((raw, text))
        best = order[np.append(text[order][1:] != text[order][:-1], True)]
        return raw[best], start[best], length[best]

    def score(self, texts: list[str | None]) -> np.ndarray:
        """0 to 1 for whole texts; null counts as empty."""
        pieces, owner = [], []
        for n, text in enumerate(texts):
            raw = (text or "").encode("utf-8", "replace")
            for at in range(0, max(1, len(raw) - OVERLAP), PIECE - OVERLAP):
                pieces.append(raw[at: at + PIECE])
                owner.append(n)
        result, some, size = np.full(len(texts), -np.inf), 0, 0
        for n, piece in enumerate(pieces):
            size += len(piece)
            if size >= PIECE or n == len(pieces) - 1:
                np.maximum.at(result, owner[some: n + 1], self.strongest(Words.read(pieces[some: n + 1]))[0])
                some, size = n + 1, 0
        return _sigmoid((result - self.threshold) / self.spread)


def train(texts: list[str], toxic: np.ndarray, seed: int = 11, rounds: int = 8) -> Network | None:
    """Learn from labelled whole texts; None without some of both classes.

    A text is as toxic as its worst window, so every round picks each text's strongest window and
    learns from those. A fifth of the texts is kept back. On it, the threshold that
    best tells the classes apart becomes the score 0.5, each class counting the same.
    """
    draw = np.random.default_rng(seed)
    held = draw.random(len(texts)) < 0.2
    if any(np.sum(toxic[part] == value) < 2 for part in (held, ~held) for value in (0, 1)):
        return None
    net, learn = Network(seed), np.flatnonzero(~held)
    words = Words.read([texts[i].encode("utf-8", "replace") for i in learn])
    label = toxic[learn].astype(np.float32)
    weight = np.where(label == 1, 0.5 / label.mean(), 0.5 / (1 - label.mean())).astype(np.float32)
    moments = {name: (np.zeros_like(v), np.zeros_like(v)) for name, v in net.p.items()}
    scale = {"words": 0.0, "letters": 0.0}
    step = 0
    for _ in range(rounds):
        _, start, length = net.strongest(words)
        for some in np.array_split(draw.permutation(len(learn)), -(-len(learn) // 64)):
            step += 1
            at, there = words.at(start[some], length[some])
            which, at = np.unique(at, return_inverse=True)
            rows, at = net.inputs(words, which), at.reshape(there.shape)
            raw, kept = net.forward(rows, at, there, keep=True)
            error = (_sigmoid(raw) - label[some]) * weight[some] / len(some)
            for name, slope in net.slopes(words, which, rows, at, there, error, kept).items():
                if isinstance(slope, tuple):
                    # All places share one scale, so that a word seen once moves little.
                    place, slope = slope
                    scale[name] = 0.99 * scale[name] + 0.01 * float((slope ** 2).mean())
                    net.p[name][place] -= EMBEDDING_RATE * slope / (np.sqrt(scale[name] / (1 - 0.99 ** step)) + 1e-12)
                    continue
                m, v = moments[name]
                m += 0.1 * (slope - m)
                v += 0.01 * (slope ** 2 - v)
                net.p[name] -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)
    raw = net.strongest(Words.read([texts[i].encode("utf-8", "replace") for i in np.flatnonzero(held)]))[0]
    clean, bad = np.sort(raw[toxic[held] == 0]), np.sort(raw[toxic[held] == 1])
    levels = np.unique(raw)
    levels = np.concatenate([levels[:1] - 1, (levels[1:] + levels[:-1]) / 2])
    right = np.searchsorted(clean, levels) / len(clean) - np.searchsorted(bad, levels) / len(bad)
    best = np.flatnonzero(right >= right.max() - 1e-9)
    net.threshold, net.spread = float(levels[best[len(best) // 2]]), float(max(1e-3, raw.std() / 2))
    return net


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = DOCS_PER_CLASS) -> Network | None:
    """Train on about ``per_class`` labelled documents of each class, drawn by a hash of doc_id.

    ``labels`` has doc_id and toxic (1 or 0; others are ignored). Texts of more than
    ``LEARNED_BYTES`` are not learned from. None without both classes.
    """
    marked = labels.where("toxic in (0, 1)").select(F.col("doc_id").alias("_doc"), "toxic").dropDuplicates(["_doc"])
    sizes = dict(marked.groupBy("toxic").count().collect())
    if len(sizes) < 2:
        return None
    share = F.when(F.col("toxic") == 1, min(1.0, per_class / sizes[1])).otherwise(min(1.0, per_class / sizes[0]))
    drawn = marked.where(F.pmod(F.xxhash64("_doc", F.lit("toxic")), F.lit(1 << 20)) < share * (1 << 20))
    # About 2 * per_class rows of two numbers, however many labels there are.
    rows = (docs.where(F.octet_length("text") <= LEARNED_BYTES).join(F.broadcast(drawn), F.col("doc_id") == F.col("_doc"))
            .select("doc_id", "text", "toxic").collect())
    rows.sort(key=lambda r: (r.doc_id, r.text))
    return train([r.text for r in rows], np.array([r.toxic for r in rows])) if rows else None


def toxicity_score(network: Network | None) -> Column:
    """The score of column text, 0 to 1; from 0.5 on a document counts as toxic.

    A null text counts as empty. Without a network every score is 0.
    """
    if network is None:
        return F.lit(0.0)

    @F.pandas_udf("double")
    def score(text: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in text:
            yield pd.Series(network.score(part.tolist()), dtype="float64")

    return score("text")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from labelled ones that are not held out."""
    held = lambda doc_id: F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").where(~held("doc_id"))
    return docs.select("doc_id", toxicity_score(learn_toxicity(docs, labels)).alias("score")).select(
        "doc_id", held("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
