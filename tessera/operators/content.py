"""Content processing: unique slugs, tag tables, feeds and content changes.

Slugs are unique across articles. Candidates for a base ``b`` are ``b``,
``b-1``, ``b-2`` …, which all share ``slug_family(b)``, so clashes can only
happen inside one family. A family with a single distinct base needs no
search: its k-th article (0-based, in arrival order) takes ``b`` or ``b-k``,
numbered with a distributed running count, so even a hot base is spread over
many tasks. Only families holding several distinct bases (titles such as
"a" and "a 1") are resolved one family per task.
"""

from __future__ import annotations

from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import search_words, slug, slug_family
from tessera.operators.ordering import prefix_sums
from tessera.sources.tables import stored


def _resolve_family(pdf: pd.DataFrame) -> pd.DataFrame:
    return _first_free(pdf, set())


def _resolve_beside(wanted: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
    return _first_free(wanted, set(held["_slug"]))


def _first_free(pdf: pd.DataFrame, taken: set[str]) -> pd.DataFrame:
    """First free candidate per row in arrival order, beside the slugs already ``taken``."""
    pdf = pdf.sort_values(["_o1", "_o2"], kind="stable")
    next_k: dict[str, int] = {}
    out = []
    for base in pdf["_base"]:
        k = next_k.get(base, 0)
        cand = base if k == 0 else f"{base}-{k}"
        while cand in taken:
            k += 1
            cand = f"{base}-{k}"
        taken.add(cand)
        next_k[base] = k + 1
        out.append(cand)
    return pd.DataFrame({"_id": pdf["_id"].to_numpy(), "slug": out})


def unique_slugs(rows: DataFrame, id_col: str, base: Column, order: list[str]) -> DataFrame:
    """(``id_col``, slug): the first free slug of ``base`` in the order ``order`` (two keys)."""
    o1, o2 = order
    r = (rows.select(F.col(id_col).alias("_id"), base.alias("_base"),
                     F.col(o1).alias("_o1"), F.col(o2).alias("_o2"))
         .filter(F.col("_base").isNotNull())
         .withColumn("_family", slug_family("_base")))
    bases = r.groupBy("_family").agg(F.countDistinct("_base").alias("_bases"))
    r = r.join(bases, "_family").checkpoint()
    single = r.filter(F.col("_bases") == 1)
    numbered = prefix_sums(single, [F.col("_base"), F.col("_o1"), F.col("_o2"), F.col("_id")],
                           F.lit(1), "_rank")
    starts = numbered.groupBy("_base").agg(F.min("_rank").alias("_start"))
    k = F.col("_rank") - F.col("_start")
    simple = (numbered.join(starts, "_base")
              .select("_id", F.when(k == 0, F.col("_base"))
                      .otherwise(F.concat(F.col("_base"), F.lit("-"), k.cast("string")))
                      .alias("slug")))
    mixed = (r.filter(F.col("_bases") > 1).select("_family", "_id", "_base", "_o1", "_o2")
             .groupBy("_family").applyInPandas(_resolve_family, "_id long, slug string"))
    return simple.unionByName(mixed).withColumnRenamed("_id", id_col)


def free_slugs(rows: DataFrame, held: DataFrame, order: list[str]) -> DataFrame:
    """(content_id, slug) for retitled ``rows``: the first slug that no row of ``held`` has.

    Only families with a retitled row are read, each by one task.
    """
    o1, o2 = order
    wanted = (rows.select(F.col("content_id").alias("_id"), slug("title").alias("_base"),
                          F.col(o1).alias("_o1"), F.col(o2).alias("_o2"))
              .withColumn("_family", slug_family("_base")))
    near = (held.select(F.col("slug").alias("_slug"), slug_family("slug").alias("_family"))
            .join(wanted.select("_family").distinct(), "_family", "left_semi"))
    return (wanted.groupBy("_family").cogroup(near.groupBy("_family"))
            .applyInPandas(_resolve_beside, "_id long, slug string").withColumnRenamed("_id", "content_id"))


def apply_patches(contents: DataFrame, patches: DataFrame, fields: list[str], order: list[str]) -> DataFrame:
    """``contents`` after partial edits: patches (content_id, logged_at, audit_id and ``fields``).

    A null field changes nothing; of several values the newest wins. ``fields`` holds the title.
    A title that gives another slug gets a free one; all other slugs stay. Every patch
    stamps updated_at.
    """
    newest = F.struct("logged_at", "audit_id")
    per = patches.groupBy("content_id").agg(
        *[F.max_by(f, F.when(F.col(f).isNotNull(), newest)).alias(f"_{f}") for f in fields],
        F.max("logged_at").alias("_updated_at"))
    edited = [F.coalesce(f"_{c}", c).alias(c) if c in [*fields, "updated_at"] else F.col(c) for c in contents.columns]
    renamed = ~slug(F.coalesce("_title", "title")).eqNullSafe(slug("title"))
    patched = contents.join(per, "content_id", "left").select(*edited, renamed.alias("_renamed")).checkpoint()
    kept, moved = (patched.filter(c).drop("_renamed") for c in (~F.col("_renamed"), F.col("_renamed")))
    return kept.unionByName(moved.drop("slug").join(free_slugs(moved, kept, order), "content_id"))


def tag_links(contents: DataFrame) -> DataFrame:
    """(content_id, tag_slug, tag_name) from the tag lists, names by first spelling.

    The first spelling is the least (created_at, content_id, list position) of
    each slug, found with a grouped ``min_by`` that combines map-side.
    """
    e = (contents.select("content_id", "created_at", F.posexplode("tags").alias("pos", "name"))
         .filter(F.col("name").isNotNull())
         .withColumn("tag_slug", slug("name")))
    names = e.groupBy("tag_slug").agg(
        F.min_by("name", F.struct("created_at", "content_id", "pos")).alias("tag_name"))
    links = e.select("content_id", "tag_slug").distinct()
    return links.join(names, "tag_slug").select("content_id", "tag_slug", "tag_name")


def tags_of(links: DataFrame) -> DataFrame:
    """(content_id, tags): tag names sorted by slug."""
    return links.groupBy("content_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("tag_slug", "tag_name"))),
                    lambda s: s["tag_name"]).alias("tags"))


def with_author_and_tags(contents: DataFrame, users: DataFrame, links: DataFrame) -> DataFrame:
    """Adds author_username ('Unknown' when missing) and tags (empty when none)."""
    names = users.select(F.col("user_id").alias("author_id"), F.col("username").alias("_u"))
    return (contents.drop("tags").join(names, "author_id", "left")
            .join(tags_of(links), "content_id", "left")
            .withColumn("author_username", F.coalesce("_u", F.lit("Unknown")))
            .withColumn("tags", F.coalesce("tags", F.array().cast("array<string>")))
            .drop("_u"))


class TagChange(NamedTuple):
    links: DataFrame
    tags: DataFrame


def replace_tags(links: DataFrame, requests: DataFrame) -> TagChange:
    """Per request (content_id, tags): null keeps the links, empty clears, else replaces.

    Tags are never deleted; new names enter the tag table by first spelling.
    """
    replacing = requests.filter(F.col("tags").isNotNull()).select("content_id")
    kept = links.join(replacing, "content_id", "left_anti")
    known = links.select("tag_slug", "tag_name").distinct()
    fresh = (tag_links(requests.filter(F.col("tags").isNotNull()))
             .join(known.withColumnRenamed("tag_name", "_known"), "tag_slug", "left")
             .withColumn("tag_name", F.coalesce("_known", "tag_name")).drop("_known"))
    new_links = kept.unionByName(fresh)
    added = fresh.select("tag_slug", "tag_name").distinct().join(known, "tag_slug", "left_anti")
    return TagChange(new_links, known.unionByName(added))


#: A part of a text, about 2,000 characters. It ends before a gap, so that no word is cut.
TEXT_PART = r"(?s).{1,2000}[^\s\p{Z}\u3001\u3002]*"


def article_words(articles: DataFrame, *keys: str) -> DataFrame:
    """``keys`` and the words, in search form, of each article's title, summary and body.

    A row holds the words of one part of the text, so that long articles take little memory. An article without text has one row.
    """
    # A line break keeps words of two fields apart.
    parts = F.regexp_extract_all(F.concat_ws("\n", "title", "summary", "body"), F.lit(TEXT_PART), F.lit(0))
    return articles.select(*keys, F.explode_outer(parts).alias("_part")).select(*keys, search_words("_part").alias("words"))


def best_matches(articles: DataFrame, searches: DataFrame, k: int) -> DataFrame:
    """The ``k`` most relevant ``articles`` for each text in the column ``search`` of the small table ``searches``.

    Relevance is BM25 (k1 = 1.2, b = 0.75) over the given articles. One pass splits the texts and keeps, of
    each article, its length and how often it holds each word that is searched for. Returns search, position, content_id, score.
    """
    asked = stored(searches.select("search").distinct().select("search", F.explode(F.array_distinct(search_words("search"))).alias("term")),
                   "searches")
    wanted = [r.term for r in asked.select("term").distinct().collect()]
    words = article_words(articles.withColumn("_row", F.monotonically_increasing_id()), "_row", "content_id")
    found = stored(words.select("_row", "content_id", F.size("words").alias("length"), F.filter("words", lambda w: w.isin(wanted)).alias("words"))
                   .groupBy("_row", "content_id").agg(F.sum("length").alias("length"), F.flatten(F.collect_list("words")).alias("words"))
                   .drop("_row"), "found")
    totals = found.agg(F.count("*").alias("articles"), F.avg("length").alias("mean_length"))
    counts = found.select("content_id", "length", F.explode("words").alias("term")).groupBy("content_id", "length", "term").count()
    holders = counts.groupBy("term").agg(F.count("*").alias("holders"))
    # One row of totals, and at most one row per searched word.
    weights = (F.broadcast(asked).join(F.broadcast(holders), "term").crossJoin(F.broadcast(totals))
               .withColumn("weight", F.log1p((F.col("articles") - F.col("holders") + 0.5) / (F.col("holders") + 0.5))))
    often = F.col("count") * 2.2 / (F.col("count") + 1.2 * (0.25 + 0.75 * F.col("length") / F.col("mean_length")))
    scores = (counts.join(F.broadcast(weights), "term").groupBy("search", "content_id")
              .agg(F.round(F.sum(F.col("weight") * often), 6).alias("score")))
    best = Window.partitionBy("search").orderBy(F.col("score").desc(), "content_id")
    return (scores.withColumn("position", F.row_number().over(best)).filter(F.col("position") <= k)
            .select("search", "position", "content_id", "score"))
