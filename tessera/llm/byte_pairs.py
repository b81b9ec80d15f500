"""Byte-level BPE encoding and decoding with a given vocabulary."""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import documents

#: How byte-level vocabularies split a text into words before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words whose ids a Python worker remembers, at most.
REMEMBERED = 150_000
#: Up to this many bytes a word is merged by scanning its ranks; longer ones use a heap.
SHORT = 96
NO_MERGE = 1 << 60


class BytePairs(dict):
    """A vocabulary and its merges; as a dict it maps words to their ids as far as remembered."""

    def __init__(self, definition: str):
        super().__init__()
        spec = json.loads(definition)
        vocab = spec["model"]["vocab"]
        byte_of = _byte_letters()
        letter = {b: c for c, b in byte_of.items()}
        self.start = [vocab[letter[b]] for b in range(256)]
        self.ranks, self.merged = {}, []  # rank by both ids in one number, and the id that each rank makes
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.ranks.setdefault(vocab[left] << 32 | vocab[right], rank)
            self.merged.append(vocab[left + right])
        self.content = {i: bytes(byte_of[c] for c in token) for token, i in vocab.items() if all(c in byte_of for c in token)}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
        self.content.update({i: token.encode() for token, i in self.special.items()})
        self.words = regex.compile(SPLIT)
        names = sorted(self.special, key=len, reverse=True)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None

    def __missing__(self, word: str) -> tuple[int, ...]:
        raw = word.encode("utf-8", "replace")
        ids = self._scan(raw) if len(raw) <= SHORT else self._heap(raw)
        if len(raw) <= SHORT and len(self) < REMEMBERED:
            self[word] = ids
        return ids

    def _rank(self, left: int, right: int) -> int:
        return self.ranks.get(left << 32 | right, NO_MERGE)

    def _scan(self, raw: bytes) -> tuple[int, ...]:
        """Hold the parts and the rank of each part with its right neighbour side by side; merge at the
        smallest rank, then refresh the ranks on both sides."""
        rank, merged = self.ranks.get, self.merged
        parts = [self.start[b] for b in raw]
        ranks = [rank(a << 32 | b, NO_MERGE) for a, b in zip(parts, parts[1:])]
        while ranks:
            least = min(ranks)
            if least == NO_MERGE:
                break
            at = ranks.index(least)
            parts[at] = new = merged[least]
            del parts[at + 1], ranks[at]
            if at < len(ranks):
                ranks[at] = rank(new << 32 | parts[at + 1], NO_MERGE)
            if at:
                ranks[at - 1] = rank(parts[at - 1] << 32 | new, NO_MERGE)
        return tuple(parts)

    def _heap(self, raw: bytes) -> tuple[int, ...]:
        """The same merges for words of any length, in n log n steps."""
        parts, end = [self.start[b] for b in raw], len(raw)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        queue = [(self._rank(parts[i], parts[i + 1]), i, parts[i], parts[i + 1]) for i in range(end - 1)]
        queue = [q for q in queue if q[0] != NO_MERGE]
        heapq.heapify(queue)
        while queue:
            least, i, left, right = heapq.heappop(queue)
            j = after[i]
            if parts[i] != left or j >= end or parts[j] != right:
                continue
            parts[i], parts[j], after[i] = self.merged[least], -1, after[j]
            if after[i] < end:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < end and (rank := self._rank(parts[a], parts[b])) != NO_MERGE:
                    heapq.heappush(queue, (rank, a, parts[a], parts[b]))
        return tuple(p for p in parts if p >= 0)

    def encode(self, text: str) -> np.ndarray:
        pieces = self.marks.split(text) if self.marks else [text]
        ids = []
        for piece in pieces:
            if piece in self.special:
                ids.append((self.special[piece],))
            elif piece:
                ids.extend(map(self.__getitem__, self.words.findall(piece)))
        return np.fromiter(chain.from_iterable(ids), dtype=np.int32)

    def decode(self, ids) -> str:
        return b"".join([self.content.get(i, b"") for i in ids]).decode("utf-8", "replace")


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file: itself if it is
    visible, else the next free one from code point 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def load_pairs(definition: str) -> BytePairs:
    """One tokenizer per worker process, kept between tasks."""
    return BytePairs(definition)


def encode_texts(docs: DataFrame, definition: str) -> DataFrame:
    """Per input row doc_id and ids, the token ids of the whole text.

    ``definition`` is the content of a tokenizer's JSON file; special tokens written in a text
    become their ids. A null text counts as empty and gives no ids. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = load_pairs(shared.value)
        for part in parts:
            for at in range(0, len(part), 256):
                some = part.iloc[at: at + 256]
                yield pd.DataFrame({"doc_id": some["doc_id"], "ids": [pairs.encode(t or "") for t in some["text"]]})

    return docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, ids array<int>")


def decode_texts(encoded: DataFrame, definition: str) -> DataFrame:
    """Per row of ``encoded`` (doc_id, ids): doc_id, ids and the decoded text.

    Ids outside the vocabulary are left out; bytes that are no UTF-8 become U+FFFD. Null ids give an empty text.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(definition)

    def decode(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = load_pairs(shared.value)
        for part in parts:
            yield part.assign(text=[pairs.decode(i.tolist()) if i is not None else "" for i in part["ids"]])

    return encoded.select("doc_id", "ids").mapInPandas(decode, "doc_id long, ids array<int>, text string")


def round_trip(docs: DataFrame, definition: str) -> DataFrame:
    """Per input row doc_id, the ids of the whole text and the text decoded from them, in one pass.

    The same as encode_texts and then decode_texts, with half the worker processes.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def both(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = load_pairs(shared.value)
        for part in parts:
            for at in range(0, len(part), 64):
                some = part.iloc[at: at + 64]
                ids = [pairs.encode(t or "") for t in some["text"]]
                yield pd.DataFrame({"doc_id": some["doc_id"], "ids": ids, "text": [pairs.decode(i.tolist()) for i in ids]})

    return docs.select("doc_id", "text").mapInPandas(both, "doc_id long, ids array<int>, text string")


def vocabulary(path: str | None = None) -> str:
    """Content of a tokenizer's JSON file, by default the one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def token_digests(docs: DataFrame, definition: str) -> DataFrame:
    """Per input row doc_id, n_tokens, and checksums of the ids and of the text decoded from them."""
    return round_trip(docs, definition).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and round-trip checksums of all documents."""
    return token_digests(documents(spark, data_dir), vocabulary())
