"""Quality scores from pairwise preferences, after the model of Bradley and Terry."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import documents, held_out

#: Labelled documents of each class that the ranking is learned from, at most.
DOCS_PER_CLASS = 10_000
#: Preference pairs per labelled document.
PAIRS_PER_DOC = 8


def text_features(text: str | None) -> list[float]:
    """Numbers that describe a whole text; a null or empty one counts as a single blank.

    Shares of lower case, upper case, digits, usual punctuation, symbols, line ends and other
    white space among the bytes; words by length; words that end in a symbol or "!"; how
    many distinct words there are for the length; words that repeat the one before.
    """
    text = text or " "
    raw = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    shares = np.bincount(raw, minlength=256) @ BYTE_KINDS / len(raw)
    words = text.split()
    count = max(1, len(words))
    distinct = len(set(words))
    return [*shares.tolist(), count / len(raw), sum(w[-1] in SYMBOLS for w in words) / count,
            distinct / count, distinct / count ** 0.8, sum(map(eq, words, words[1:])) / count,
            sum(map(str.isupper, words)) / count, float(np.log1p(count)) / 10]


def _byte_kinds() -> np.ndarray:
    kinds = np.zeros((256, 7))
    for byte in range(256):
        char = chr(byte) if byte < 128 else "a"
        kind = (0 if char.islower() else 1 if char.isupper() else 2 if char.isdigit() else 3 if char in ".,;:?'-"
                else 5 if char == "\n" else 6 if char.isspace() else 4)
        kinds[byte, kind] = 1
    return kinds


SYMBOLS = frozenset("!#$%&*+/<=>@\\^_`{|}~")
BYTE_KINDS = _byte_kinds()


@dataclass(frozen=True)
class Ranking:
    """A linear strength over features, and how strengths map to 0 to 1."""

    centre: np.ndarray
    weights: np.ndarray
    threshold: float
    spread: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """1 / (1 + exp(-(strength - threshold) / spread)) for each row."""
        level = ((features - self.centre) @ self.weights - self.threshold) / self.spread
        return 1 / (1 + np.exp(-np.clip(level, -500, 500)))


def fit_ranking(good: np.ndarray, bad: np.ndarray, seed: int = 5) -> Ranking:
    """Learn strengths so that good documents win their pairs against bad ones.

    Each pair's loss is log(1 + exp(-w (good - bad))), minimised by Newton steps with a small
    ridge. The threshold is that quantile of all strengths which best tells the
    classes apart, each class counting the same.
    """
    both = np.vstack([good, bad])
    centre, scale = both.mean(axis=0), both.std(axis=0) + 1e-9
    good, bad = (good - centre) / scale, (bad - centre) / scale
    draw = np.random.default_rng(seed)
    n = PAIRS_PER_DOC * max(len(good), len(bad))
    wins = good[draw.integers(len(good), size=n)] - bad[draw.integers(len(bad), size=n)]
    w = np.zeros(wins.shape[1])
    for _ in range(25):
        lose = 1 / (1 + np.exp(np.clip(wins @ w, -500, 500)))
        step = np.linalg.solve((wins * (lose * (1 - lose))[:, None]).T @ wins / n + 1e-3 * np.eye(len(w)),
                               wins.T @ lose / n - 1e-3 * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    strong, weak = np.sort(good @ w), np.sort(bad @ w)
    levels = np.quantile(np.concatenate([strong, weak]), np.linspace(0, 1, 1001))
    levels = (levels[1:] + levels[:-1]) / 2
    right = 1 - np.searchsorted(strong, levels) / len(strong) + np.searchsorted(weak, levels) / len(weak)
    best = np.flatnonzero(right >= right.max() - 1e-12)
    threshold = float(levels[best[len(best) // 2]])
    return Ranking(centre, w / scale, threshold, float(max(1e-6, np.std(np.concatenate([strong, weak])) / 2)))


def learn_quality(docs: DataFrame, labels: DataFrame, per_class: int = DOCS_PER_CLASS) -> Ranking | None:
    """Fit on about ``per_class`` labelled documents of each class, drawn by a hash of doc_id.

    ``labels`` has doc_id and quality (1 good, 0 bad; others are ignored). None without both classes.
    """
    marked = labels.where("quality in (0, 1)").select(F.col("doc_id").alias("_doc"), "quality").dropDuplicates(["_doc"])
    sizes = dict(marked.groupBy("quality").count().collect())
    if len(sizes) < 2:
        return None
    share = F.when(F.col("quality") == 1, min(1.0, per_class / sizes[1])).otherwise(min(1.0, per_class / sizes[0]))
    drawn = marked.where(F.pmod(F.xxhash64("_doc", F.lit("quality")), F.lit(1 << 20)) < share * (1 << 20))

    def describe(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"quality": part["quality"], "features": [text_features(t) for t in part["text"]]})

    # About 2 * per_class rows of two numbers, however many labels there are.
    rows = (docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("_doc")).select("quality", "text")
            .mapInPandas(describe, "quality int, features array<double>").collect())
    good, bad = (np.array([r.features for r in rows if r.quality == q]) for q in (1, 0))
    return fit_ranking(good, bad) if len(good) and len(bad) else None


def quality_score(ranking: Ranking | None) -> Column:
    """The score of column text, 0 to 1; from 0.5 on a document counts as good.

    A null text counts as empty. Without a ranking every score is 0.5.
    """
    if ranking is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        features = np.array([text_features(t) for t in text]).reshape(len(text), -1)
        return pd.Series(ranking.score(features) if len(text) else [], dtype="float64")

    return score("text")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs``, all columns kept, without those that the ranking learned from ``labels`` rejects."""
    return docs.where(quality_score(learn_quality(docs, labels)) >= 0.5)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, learned from labelled ones that are not held out."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").where(~held_out("doc_id"))
    return docs.select("doc_id", quality_score(learn_quality(docs, labels)).alias("score")).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
