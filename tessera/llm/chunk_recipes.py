"""Exact duplicates found by comparing lists of chunk identifiers instead of whole texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import documents, staged

#: A chunk ends at the first sentence or line end after 2,000 characters, or after 8,192 at the latest.
#: The ends depend on the text alone, so equal passages give equal chunks.
CHUNK = r"(?s).{2000,8190}?[.\n]\s|.{1,8192}"


def exact_groups(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are identical; of each group the largest ``doc_id`` stays.

    Each text is cut into content-defined chunks. Chunks are deduplicated by
    identifier and content in one shuffle, which also proves that no identifier stands
    for two contents. A document is then its ordered list of identifiers, and only
    these short lists are grouped and joined.

    Returns per input row doc_id, keep_id, group_size, kept, text_sha256. A null text
    counts as empty, and all empty texts are one group. Rows repeated under one
    doc_id share its fate. A null doc_id never wins against another id. Other
    columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    chunks = F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0))
    digest = lambda c: F.unhex(F.sha2(c, 256))
    stored = (texts.select(F.explode(chunks).alias("chunk"))
              .select(digest("chunk").alias("id"), "chunk").distinct())
    unproven = stored.groupBy("id").count().where("count > 1")
    # Were two contents ever to share an identifier, lists of the contents themselves are compared.
    name = digest if unproven.isEmpty() else (lambda c: c.cast("binary"))
    recipes = staged(texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"),
                                  F.transform(chunks, name).alias("recipe")), "recipes")
    groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"),
                                           F.count("*").alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def keep_one_copy(docs: DataFrame) -> DataFrame:
    """``docs`` without exact copies, all columns kept; rows repeated under one doc_id count once."""
    stay = exact_groups(docs).where("kept").groupBy(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_text")).count()
    stay = staged(stay, "stay")
    same = F.col("all.doc_id").eqNullSafe(F.col("stay._id")) & (F.sha2(F.coalesce("all.text", F.lit("")), 256) == F.col("stay._text"))
    kept = docs.alias("all").join(stay.alias("stay"), same, "left_semi")
    return kept if stay.where("count > 1").isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_groups(documents(spark, data_dir))
