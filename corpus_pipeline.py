"""From raw documents to token ids: filter, deduplicate, mix and encode a training corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.byte_pairs import round_trip, vocabulary
from tessera.llm.chunk_recipes import keep_one_copy
from tessera.llm.common import documents, held_out, staged
from tessera.llm.mixing import resample
from tessera.llm.quality import keep_good
from tessera.llm.shingle_join import keep_one_near_copy


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality ranking accepts."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").where(~held_out("doc_id"))
    return keep_good(docs, labels)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return keep_one_copy(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_near_copy(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the source weights ask for."""
    return resample(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, their number and the text decoded from them."""
    return round_trip(docs, vocabulary()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality", drop_poor),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``; each starts from the files of the one before."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
