"""Language identification with hyperdimensional letter n-gram profiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import documents, held_out

DIMENSIONS = 1024
#: Letters share this many random vectors by code point.
LETTERS = 4096
NGRAM = 3
#: Documents per language that profiles are learned from, at most.
DOCS_PER_LANGUAGE = 4000
#: N-grams bound at a time, which bounds memory for texts of any length.
STEP = 4096
UNKNOWN = "und"


def letter_vectors(seed: int = 11) -> np.ndarray:
    """A random vector of +1 and -1 for each letter at each place of an n-gram.

    Place k holds the letter's vector turned by k components, so the order of letters counts.
    """
    base = np.random.default_rng(seed).choice(np.array([-1, 1], dtype=np.int8), size=(LETTERS, DIMENSIONS))
    base[0] = np.random.default_rng(seed + 1).choice(np.array([-1, 1], dtype=np.int8), size=DIMENSIONS)
    return np.stack([np.roll(base, k, axis=1) for k in range(NGRAM)])


def text_vector(text: str | None, letters: np.ndarray) -> np.ndarray | None:
    """The bundled n-gram vector of a whole text; None without a letter.

    Letters are lower-cased, and each run of other characters counts as one word end.
    """
    if not text:
        return None
    low = text.lower()
    codes = np.frombuffer(low.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    kinds, where = np.unique(codes, return_inverse=True)
    alphabetic = np.array([chr(c).isalpha() for c in kinds])
    if not alphabetic.any():
        return None
    symbols = np.where(alphabetic, 1 + kinds % (LETTERS - 1), 0)[where].astype(np.int64)
    symbols = np.concatenate([[0], symbols, [0]])
    symbols = symbols[np.r_[True, (symbols[1:] != 0) | (symbols[:-1] != 0)]]
    if len(symbols) < NGRAM:
        return None
    grams = symbols[: len(symbols) - NGRAM + 1].copy()
    for k in range(1, NGRAM):
        grams = grams * LETTERS + symbols[k: len(symbols) - NGRAM + 1 + k]
    grams, counts = np.unique(grams, return_counts=True)
    total = np.zeros(DIMENSIONS, dtype=np.float32)
    for at in range(0, len(grams), STEP):
        some = grams[at: at + STEP]
        bound = letters[0][some % LETTERS]
        for k in range(1, NGRAM):
            bound = bound * letters[k][some // LETTERS ** k % LETTERS]
        total += np.sqrt(counts[at: at + STEP]).astype(np.float32) @ bound.astype(np.float32)
    norm = np.linalg.norm(total)
    return total / norm if norm else None


def learn_profiles(docs: DataFrame, per_language: int = DOCS_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """One unit vector per value of ``lang`` in ``docs`` (text, lang).

    Uses about ``per_language`` documents of each language, drawn by a hash of the text. Each
    task bundles its documents, and Spark adds up the few vectors.
    """
    known = docs.where("lang is not null and text is not null").select("text", F.col("lang").cast("string").alias("lang"))
    sizes = dict(known.groupBy("lang").count().collect())
    if not sizes:
        return {}
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    drawn = known.where(F.pmod(F.xxhash64("text", F.lit("profile")), F.lit(1 << 20)) < shares[F.col("lang")] * (1 << 20))

    def bundle(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters, sums = letter_vectors(), {}
        for part in parts:
            for text, lang in zip(part["text"], part["lang"]):
                vector = text_vector(text, letters)
                if vector is not None:
                    sums[lang] = sums.get(lang, 0) + vector.astype(np.float64)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "vector": [v.tolist() for v in sums.values()]})

    added = (drawn.mapInPandas(bundle, "lang string, vector array<double>")
             .select("lang", F.posexplode("vector").alias("at", "value"))
             .groupBy("lang", "at").agg(F.sum("value").alias("value"))
             .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("vector")))
    found = {}
    for lang, vector in added.select("lang", "vector.value").sort("lang").collect():
        norm = np.linalg.norm(vector)
        if norm:
            found[lang] = np.asarray(vector) / norm
    return found


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """Per input row doc_id, lang_pred and score, the cosine with the best profile, 0 at least.

    A null text, a text without a letter and an empty set of profiles give ``und`` and 0.
    Equal cosines go to the first language in order. Only the text is read besides doc_id.
    """
    names = sorted(profiles)
    matrix = np.array([profiles[n] for n in names])

    def predict(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters = letter_vectors()
        for part in parts:
            langs, scores = [], []
            for text in part["text"]:
                vector = text_vector(text, letters) if names else None
                if vector is None:
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                near = matrix @ vector
                best = int(near.argmax())
                langs.append(names[best])
                scores.append(min(1.0, max(0.0, float(near[best]))))
            yield pd.DataFrame({"doc_id": part["doc_id"], "lang_pred": langs, "score": scores})

    return docs.select("doc_id", "text").mapInPandas(predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents, by profiles learned from those that are not held out."""
    docs = documents(spark, data_dir)
    profiles = learn_profiles(docs.where(~held_out("doc_id")))
    return identify_languages(docs, profiles).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
