"""A queue of edits, publications, withdrawals and deletions, applied to the articles one by one.

Whether a request applies depends on its actor, whose rights do not change, and
on no earlier deletion of the article. So that is settled by joins, and the final
fields are the last values given. Only slugs depend on other articles: a retitled
article takes the first slug that is free at that moment. All
candidates of a title belong to one slug family, and each article's moves
between families are known beforehand. The families are therefore folded
independently, in order of the requests.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import norm_upper, slug, slug_family
from tessera.operators.access import owner_or_permission

PERMISSIONS = {"EDIT": "Content:Update", "PUBLISH": "Content:Publish", "UNPUBLISH": "Content:Publish",
               "DELETE": "Content:Delete"}


class SlugRegister:
    """The slugs in use in one family, and the first free one of any base."""

    def __init__(self):
        self.holder: dict[str, int] = {}
        self.slug_of: dict[int, str] = {}
        self.next: dict[str, int] = {}          # below it, a base's numbers are taken or in ``freed``
        self.freed: dict[str, list[int]] = {}

    def hold(self, article: int, text: str) -> None:
        self.holder[text], self.slug_of[article] = article, text

    def release(self, article: int) -> None:
        text = self.slug_of.pop(article, None)
        if text is None:
            return
        del self.holder[text]
        base, _, number = text.rpartition("-")
        places = [(text, 0)]
        if number.isdecimal() and str(int(number)) == number != "0":
            places.append((base, int(number)))
        for base, k in places:
            if k < self.next.get(base, 0):
                heappush(self.freed.setdefault(base, []), k)

    def claim(self, article: int, base: str) -> str:
        self.release(article)
        freed = self.freed.get(base, [])
        while freed:
            text = _candidate(base, heappop(freed))
            if text not in self.holder:
                break
        else:
            k = self.next.get(base, 0)
            while _candidate(base, k) in self.holder:
                k += 1
            self.next[base], text = k + 1, _candidate(base, k)
        self.hold(article, text)
        return text


def _candidate(base: str, k: int) -> str:
    return f"{base}-{k}" if k else base


def _assign_slugs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    family, register = None, SlugRegister()
    for events in batches:
        given = []
        for at, article, kind, text, request in zip(*(events[c] for c in ("family", "content_id", "kind", "text", "request_id"))):
            if at != family:
                family, register = at, SlugRegister()
            if kind == "hold":
                register.hold(article, text)
            elif kind == "leave":
                register.release(article)
            else:
                given.append((article, request, register.claim(article, text)))
        yield pd.DataFrame(given, columns=["content_id", "request_id", "slug"])


def retitle(slugs: DataFrame, claims: DataFrame, gone: DataFrame) -> DataFrame:
    """The slug of each claim: (content_id, request_id, slug).

    ``slugs`` (content_id, slug) are in use at the start. ``claims`` (content_id,
    requested_at, request_id, text) ask for the first free slug of a base, ``gone``
    (content_id, requested_at, request_id) give theirs up. One task holds the slugs of a family.
    """
    held = slugs.filter("slug IS NOT NULL").select("content_id", F.lit("hold").alias("kind"), F.col("slug").alias("text"),
                                                   F.lit(None).cast("timestamp_ntz").alias("requested_at"), F.lit(None).cast("long").alias("request_id"))
    moves = (claims.withColumn("kind", F.lit("claim"))
             .unionByName(gone.select("*", F.lit("leave").alias("kind"), F.lit(None).cast("string").alias("text"))))
    mine = held.join(moves.select("content_id").distinct(), "content_id", "left_semi")
    by_article = Window.partitionBy("content_id").orderBy("requested_at", "request_id")
    events = mine.unionByName(moves).withColumn("family", slug_family("text")).withColumn("_before", F.lag("family").over(by_article))
    # Leaving a family is an event there, at the time of the claim elsewhere.
    left = (events.filter((F.col("kind") != "hold") & F.col("_before").isNotNull() & ~F.col("_before").eqNullSafe(F.col("family")))
            .withColumns({"family": F.col("_before"), "kind": F.lit("leave")}))
    claimed = events.filter("kind = 'claim'")
    everyone = held.withColumn("family", slug_family("text")).unionByName(claimed.drop("_before")).unionByName(left.drop("_before"))
    return (everyone.join(claimed.select("family").distinct(), "family", "left_semi")
            .repartition("family").sortWithinPartitions("family", F.col("requested_at").asc_nulls_first(), "request_id", "content_id")
            .mapInPandas(_assign_slugs, "content_id long, request_id long, slug string"))


class Edited(NamedTuple):
    contents: DataFrame   # the articles left, with their slug
    refused: DataFrame    # request_id


def process_requests(contents: DataFrame, requests: DataFrame, users: DataFrame) -> Edited:
    """``contents`` (articles with their ``slug``) after all ``requests``, applied by (requested_at, request_id).

    A request applies if its article still exists and its actor wrote the article or holds the
    permission of the action. Null fields, and a null or empty title or body, change nothing.
    """
    asked = requests.withColumn("action", norm_upper("action")).withColumnRenamed("actor_id", "user_id")
    may = None
    for permission in sorted(set(PERMISSIONS.values())):
        actions = [a for a, p in PERMISSIONS.items() if p == permission]
        part = owner_or_permission(asked.filter(F.col("action").isin(*actions)), contents, users, permission).filter("allowed")
        may = part if may is None else may.unionByName(part)
    order = F.struct("requested_at", "request_id")
    ends = (may.filter("action = 'DELETE'").groupBy("content_id").agg(F.min(order).alias("_end")))
    applied = may.join(ends, "content_id", "left").filter(F.col("_end").isNull() | (order <= F.col("_end"))).drop("_end").checkpoint()
    edit = F.col("action") == "EDIT"
    given = {"title": edit & (F.col("title") != ""), "body": edit & (F.col("body") != ""),
             "summary": edit & F.col("summary").isNotNull(), "tags": edit & F.col("tags").isNotNull()}
    deleted = applied.filter("action = 'DELETE'").select("content_id", "requested_at", "request_id")
    claims = applied.filter(given["title"]).select("content_id", "requested_at", "request_id", slug("title").alias("text"))
    titled = retitle(contents.select("content_id", "slug"), claims, deleted)

    def last(value: str, when: Column) -> Column:
        return F.max_by(value, F.when(when, order)).alias(f"_{value}")

    shown = F.col("action").isin("PUBLISH", "UNPUBLISH")
    state = applied.withColumn("status", F.when(F.col("action") == "PUBLISH", "Published").otherwise("Draft"))
    new = state.groupBy("content_id").agg(
        *[last(name, when) for name, when in given.items()], last("status", shown),
        F.max(F.when(F.col("action") == "PUBLISH", F.col("requested_at"))).alias("_published_at"),
        F.max("requested_at").alias("_updated_at"))
    slugs = titled.join(claims.select("request_id", "requested_at"), "request_id").groupBy("content_id").agg(F.max_by("slug", order).alias("_slug"))
    edited = ["title", "body", "summary", "tags", "status", "published_at", "updated_at", "slug"]
    left = (contents.join(deleted, "content_id", "left_anti").join(new, "content_id", "left").join(slugs, "content_id", "left")
            .select(*[F.coalesce(f"_{c}", c).alias(c) if c in edited else F.col(c) for c in contents.columns]))
    return Edited(left, requests.join(applied.select("request_id"), "request_id", "left_anti"))
